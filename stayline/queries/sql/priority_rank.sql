-- needs: customer_actions
SELECT customer_id, health_segment, score_confidence, churn_probability, next_best_action,
       top_driver, expected_net_value, priority_score,
       rank() OVER (ORDER BY priority_score DESC NULLS LAST) AS priority_rank
FROM customer_actions
