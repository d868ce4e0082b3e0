-- needs: health_history
WITH outcomes AS (
    SELECT snapshot_date, health_segment,
           count(date) = 0 AS lapsed,
           sum(amount) FILTER (isfinite(amount)) AS spend
    FROM health_history h
    LEFT JOIN purchases p
           ON p.customer_id = h.customer_id
          AND date BETWEEN snapshot_date + 1 AND snapshot_date + 90
    WHERE snapshot_date <= DATE '2025-12-01'
    GROUP BY snapshot_date, h.customer_id, health_segment
)
SELECT snapshot_date, health_segment,
       count(*) AS customers,
       count(*) FILTER (lapsed) AS lapsed_customers,
       lapsed_customers / customers AS lapse_rate,
       coalesce(sum(spend), 0) AS later_spend
FROM outcomes
GROUP BY snapshot_date, health_segment
