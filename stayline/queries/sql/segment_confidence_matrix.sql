-- needs: customer_value
SELECT health_segment,
       avg(expected_net_value) FILTER (score_confidence = 'High') AS high,
       avg(expected_net_value) FILTER (score_confidence = 'Medium') AS medium,
       avg(expected_net_value) FILTER (score_confidence = 'Low') AS low
FROM customer_value
GROUP BY health_segment
