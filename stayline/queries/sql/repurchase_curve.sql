WITH visits AS (
    SELECT DISTINCT customer_id, date
    FROM purchases
    WHERE customer_id IS NOT NULL AND date <= DATE '2026-03-01'
), waits AS (
    SELECT (coalesce(min(later.date), DATE '2026-03-01') - visit.date)::INTEGER AS days,
           count(later.date) > 0 AS has_ended
    FROM visits visit
    LEFT JOIN visits later ON later.customer_id = visit.customer_id AND later.date > visit.date
    GROUP BY visit.customer_id, visit.date
), exposed AS (
    SELECT days,
           sum(count(*)) OVER (ORDER BY days DESC)::BIGINT AS at_risk,
           count(*) FILTER (has_ended) AS returned,
           count(*) FILTER (NOT has_ended) AS still_open
    FROM waits
    GROUP BY days
)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY days) AS still_away FROM exposed
