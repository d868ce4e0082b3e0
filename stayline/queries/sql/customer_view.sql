-- needs: health_scores, customer_value, customer_actions, transactions_summary
SELECT customer_id, h.health_score, h.health_segment, h.churn_probability, h.sentiment_mean,
       v.score_confidence, v.retention_uplift_prob, v.intervention_cost, v.expected_clv_saved,
       v.expected_net_value, a.next_best_action, a.final_action_cost, a.priority_score,
       t.total_spend, t.purchases
FROM health_scores h
JOIN customer_value v USING (customer_id)
JOIN customer_actions a USING (customer_id)
JOIN transactions_summary t USING (customer_id)
