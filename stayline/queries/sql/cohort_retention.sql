WITH known AS (
    SELECT *, date_trunc('month', min(date) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM purchases
    WHERE customer_id IS NOT NULL AND date <= DATE '2026-03-01'
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS size FROM known GROUP BY cohort
)
SELECT cohort,
       date_diff('month', cohort, date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS spend,
       customers / size AS retention
FROM known JOIN sizes USING (cohort)
GROUP BY cohort, months_since, size
