-- needs: scaled_customers
SELECT customer_id,
       round_even(100 * (0.4 * staying + 0.3 * mood + 0.3 * rfm) * 100, 0) / 100 AS health_score,
       CASE WHEN health_score >= 70 THEN 'Healthy'
            WHEN health_score >= 40 THEN 'At Risk'
            ELSE 'Critical' END AS health_segment,
       churn_probability, sentiment_mean, recency_days, frequency, monetary_avg, clv
FROM scaled_customers
