-- needs: strategic_segments, customer_value
SELECT strategic_segment,
       coalesce(avg(expected_net_value) FILTER (score_confidence = 'High'), 0) AS high,
       coalesce(avg(expected_net_value) FILTER (score_confidence = 'Medium'), 0) AS medium,
       coalesce(avg(expected_net_value) FILTER (score_confidence = 'Low'), 0) AS low
FROM strategic_segments JOIN customer_value USING (customer_id)
GROUP BY strategic_segment
