-- needs: customer_actions
SELECT row_number() OVER (ORDER BY priority_score DESC NULLS LAST, customer_id)::INTEGER
           AS position,
       customer_id, health_segment, next_best_action, top_driver, clv, final_action_cost,
       expected_net_value, priority_score
FROM customer_actions
QUALIFY position <= 3000
