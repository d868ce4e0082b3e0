-- needs: health_scores
SELECT health_segment,
       count(*) AS customers,
       count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, health_segment)::INTEGER AS position
FROM health_scores
GROUP BY health_segment
