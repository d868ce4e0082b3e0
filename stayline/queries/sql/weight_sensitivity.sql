-- needs: scaled_customers, health_scores
WITH weights AS (
    SELECT c::INTEGER AS churn_weight, s::INTEGER AS sentiment_weight,
           (100 - c - s)::INTEGER AS rfm_weight
    FROM (SELECT c, unnest(range(10, 100 - c, 10)) AS s FROM range(10, 90, 10) AS steps(c))
), rescored AS (
    SELECT weights.*,
           health_segment,
           churn_weight * staying + sentiment_weight * mood + rfm_weight * rfm AS blend,
           round_even(blend * 100, 0) / 100 AS score,
           CASE WHEN score >= 70 THEN 'Healthy'
                WHEN score >= 40 THEN 'At Risk'
                WHEN score < 40 THEN 'Critical' END AS segment
    FROM weights LEFT JOIN (scaled_customers JOIN health_scores USING (customer_id)) ON true
)
SELECT churn_weight, sentiment_weight, rfm_weight,
       count(*) FILTER (segment = 'Healthy') AS healthy,
       count(*) FILTER (segment = 'At Risk') AS at_risk,
       count(*) FILTER (segment = 'Critical') AS critical,
       count(*) FILTER (segment <> health_segment) AS customers_moved
FROM rescored
GROUP BY ALL
