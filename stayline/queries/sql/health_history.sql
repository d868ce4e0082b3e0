-- needs: keyword_sentiment
WITH snapshots AS (
    SELECT day::DATE AS snapshot_date
    FROM generate_series(DATE '2025-04-01', DATE '2026-03-01', INTERVAL 1 MONTH) AS days(day)
), bought AS (
    SELECT snapshot_date, customer_id,
           date_diff('day', max(date), snapshot_date) AS r,
           count(amount) FILTER (NOT isnan(amount)) AS f,
           avg(amount) FILTER (NOT isnan(amount)) AS average
    FROM purchases JOIN snapshots ON date <= snapshot_date
    WHERE customer_id IS NOT NULL
    GROUP BY snapshot_date, customer_id
), wrote AS (
    SELECT snapshot_date, customer_id,
           round(avg(sentiment_score), 9) AS mean,
           count(text) FILTER (source = 'support_tickets') AS tickets
    FROM keyword_sentiment JOIN snapshots ON date <= snapshot_date
    GROUP BY snapshot_date, customer_id
), profiles AS (
    SELECT bought.*,
           if(isfinite(average), average, 0) AS m,
           coalesce(mean, 0) AS s,
           ((r > 90 AND s < -0.10) OR (r > 110 AND coalesce(tickets, 0) > 5))::INTEGER AS churned
    FROM bought LEFT JOIN wrote USING (snapshot_date, customer_id)
), scaled AS (
    SELECT *,
           if(average < 1, 1, average) * greatest(f, 1)
               / greatest(avg((r > 90 AND s < -0.15)::INTEGER) OVER w, 0.03) AS value,
           coalesce((r - min(r) OVER w) / nullif(max(r) OVER w - min(r) OVER w, 0), 0.5) AS r01,
           coalesce((f - min(f) OVER w) / nullif(max(f) OVER w - min(f) OVER w, 0), 0.5) AS f01,
           coalesce((m - min(m) OVER w) / nullif(max(m) OVER w - min(m) OVER w, 0), 0.5) AS m01,
           coalesce((s - min(s) OVER w) / nullif(max(s) OVER w - min(s) OVER w, 0), 0.5) AS s01,
           0.4 * (1 - r01) + 0.3 * f01 + 0.3 * m01 AS rfm
    FROM profiles
    WINDOW w AS (PARTITION BY snapshot_date)
)
SELECT snapshot_date, customer_id, r AS recency_days, s AS sentiment_mean,
       if(isfinite(value), value, 0) AS clv,
       churned,
       round_even(100 * (0.4 * (1 - churned) + 0.3 * s01 + 0.3 * rfm) * 100, 0) / 100
           AS health_score,
       CASE WHEN health_score >= 70 THEN 'Healthy'
            WHEN health_score >= 40 THEN 'At Risk'
            ELSE 'Critical' END AS health_segment
FROM scaled
