-- needs: customer_value, customer_features, high_value_customers
SELECT customer_id, health_segment, v.clv, sentiment_mean, expected_roi,
       CASE health_segment
           WHEN 'Critical' THEN if(
               high.clv IS NULL, 'Tier B Rescue (Critical)', 'Tier A Rescue (High CLV Critical)')
           WHEN 'At Risk' THEN if(
               sentiment_mean < -0.2, 'Tier C Sentiment Recovery', 'Tier D Retention Nurture')
           ELSE if(
               round(expected_roi, 6) >= round(quantile_cont(expected_roi, 0.75) OVER (), 6),
               'Tier E Expansion', 'Tier F Maintain')
       END AS strategic_segment
FROM customer_value v
JOIN customer_features USING (customer_id)
LEFT JOIN high_value_customers high USING (customer_id)
