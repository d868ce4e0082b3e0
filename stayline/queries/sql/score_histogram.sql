-- needs: health_scores
WITH scores AS (
    SELECT round(health_score * 100)::BIGINT AS hundredths FROM health_scores
), bins AS (
    SELECT unnest(range(1, 31))::INTEGER AS bin,
           min(hundredths) - if(min(hundredths) = max(hundredths), 50, 0) AS lo,
           max(hundredths) + if(min(hundredths) = max(hundredths), 50, 0) AS hi
    FROM scores
    HAVING count(*) > 0
)
SELECT bin,
       (lo + (bin - 1) * (hi - lo) / 30) / 100 AS bin_start,
       (lo + bin * (hi - lo) / 30) / 100 AS bin_end,
       count(hundredths) AS customers
FROM bins
LEFT JOIN scores
       ON 30 * (hundredths - lo) >= (bin - 1) * (hi - lo)
      AND (30 * (hundredths - lo) < bin * (hi - lo) OR bin = 30)
GROUP BY ALL
