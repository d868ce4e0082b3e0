-- needs: rfm_base, customer_sentiment
WITH profiles AS (
    SELECT rfm_base.*, coalesce(COLUMNS('^sentiment_'), 0)
    FROM rfm_base LEFT JOIN customer_sentiment USING (customer_id)
), valued AS (
    SELECT *,
           if(isnan(monetary_avg) IS FALSE, greatest(monetary_avg, 1), NULL) AS avg_purchase_value,
           greatest(frequency, 1) AS purchase_frequency,
           avg_purchase_value * purchase_frequency / greatest(
               avg((recency_days > 90 AND sentiment_mean < -0.15)::INTEGER) OVER (), 0.03) AS clv,
           ((recency_days > 90 AND sentiment_mean < -0.10)
               OR (recency_days > 110 AND ticket_volume > 5))::INTEGER AS churned
    FROM profiles
)
SELECT * REPLACE (
    if(isfinite(monetary_total), monetary_total, 0) AS monetary_total,
    if(isfinite(monetary_avg), monetary_avg, 0) AS monetary_avg,
    if(isfinite(resolution_time_avg), resolution_time_avg, 0) AS resolution_time_avg,
    if(isfinite(avg_purchase_value), avg_purchase_value, 0) AS avg_purchase_value,
    if(isfinite(clv), clv, 0) AS clv
)
FROM valued
