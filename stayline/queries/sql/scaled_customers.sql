-- The features with each customer's usable risk and the scaled parts of the health score.
-- needs: customer_features
WITH ranges AS (
    SELECT *,
           min(COLUMNS('(recency_days|^frequency|monetary_avg|sentiment_mean)')) OVER () AS 'lo_\1',
           max(COLUMNS('(recency_days|^frequency|monetary_avg|sentiment_mean)')) OVER () AS 'hi_\1'
    FROM customer_features
)
SELECT ranges.*,
       CASE WHEN risk BETWEEN 0 AND 1 THEN risk END AS churn_probability,
       1 - coalesce(churn_probability, churned) AS staying,
       coalesce((sentiment_mean - lo_sentiment_mean)
           / nullif(hi_sentiment_mean - lo_sentiment_mean, 0), 0.5) AS mood,
       0.4 * (1 - coalesce((recency_days - lo_recency_days)
           / nullif(hi_recency_days - lo_recency_days, 0), 0.5))
       + 0.3 * coalesce((frequency - lo_frequency) / nullif(hi_frequency - lo_frequency, 0), 0.5)
       + 0.3 * coalesce((monetary_avg - lo_monetary_avg)
           / nullif(hi_monetary_avg - lo_monetary_avg, 0), 0.5) AS rfm
FROM ranges LEFT JOIN risk_scores USING (customer_id)
