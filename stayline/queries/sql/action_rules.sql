-- needs: health_scores, high_value_customers
WITH playbook(rule, next_best_action, action_reason, cost) AS (
    VALUES (1, 'Executive retention outreach', 'High value account with critical risk', 55),
           (2, 'Priority support callback', 'Critical health segment', 25),
           (3, 'Proactive issue resolution', 'Negative sentiment trend', 22),
           (4, 'Targeted retention offer', 'High recency and declining activity', 18),
           (5, 'Upsell premium plan', 'High value healthy customer', 12),
           (6, 'Automated check-in email', 'Maintain engagement', 3)
), matched AS (
    SELECT customer_id,
           health_segment,
           CASE WHEN health_segment = 'Critical' THEN if(high.clv IS NULL, 2, 1)
                WHEN health_segment = 'Healthy' THEN if(high.clv IS NULL, 6, 5)
                WHEN sentiment_mean < -0.2 THEN 3
                WHEN recency_days > 90 THEN 4
                ELSE 6 END AS rule
    FROM health_scores LEFT JOIN high_value_customers high USING (customer_id)
)
SELECT customer_id, health_segment, next_best_action, action_reason,
       cost::DOUBLE AS final_action_cost
FROM matched JOIN playbook USING (rule)
