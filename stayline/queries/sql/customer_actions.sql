-- needs: customer_value, action_rules, top_drivers
SELECT customer_id, v.health_segment, health_score, churn_probability, clv, expected_clv_saved,
       expected_net_value, expected_roi, score_confidence, next_best_action, action_reason,
       top_driver, final_action_cost,
       round(0.45 * churn_probability
           + 0.35 * greatest(expected_net_value, 0) / greatest(max(expected_net_value) OVER (), 1)
           + 0.20 * CASE score_confidence WHEN 'High' THEN 1 WHEN 'Medium' THEN 0.85 ELSE 0.7 END
           - 0.10 * final_action_cost / greatest(max(final_action_cost) OVER (), 1), 9)
           AS priority_score
FROM customer_value v JOIN action_rules USING (customer_id) JOIN top_drivers USING (customer_id)
