-- needs: rfm_base, customer_sentiment
WITH filled AS (
    SELECT customer_id,
           recency_days IS NULL AS recency_imputed,
           coalesce(recency_days, median(recency_days) OVER (), 0)::DOUBLE AS r,
           coalesce(frequency, 0) AS f,
           if(isfinite(monetary_avg), monetary_avg, 0) AS m,
           coalesce(sentiment_mean, 0) AS s
    FROM rfm_base FULL JOIN customer_sentiment USING (customer_id)
)
SELECT customer_id,
       r AS recency_days,
       recency_imputed,
       1 - coalesce((r - min(r) OVER ()) / nullif(max(r) OVER () - min(r) OVER (), 0), 0.5)
           AS recency_component,
       coalesce((f - min(f) OVER ()) / nullif(max(f) OVER () - min(f) OVER (), 0), 0.5)
           AS frequency_component,
       coalesce((m - min(m) OVER ()) / nullif(max(m) OVER () - min(m) OVER (), 0), 0.5)
           AS monetary_component,
       coalesce((s - min(s) OVER ()) / nullif(max(s) OVER () - min(s) OVER (), 0), 0.5)
           AS sentiment_component,
       0.4 * recency_component + 0.3 * frequency_component + 0.3 * monetary_component
           AS rfm_component
FROM filled
