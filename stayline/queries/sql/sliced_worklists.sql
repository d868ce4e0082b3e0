-- needs: customer_actions
SELECT segment AS health_segment, confidence AS score_confidence, action AS next_best_action,
       rank() OVER selection AS priority_rank,
       customer_id, priority_score, final_action_cost, expected_net_value,
       sum(final_action_cost) OVER selection AS cumulative_cost
FROM customer_actions,
     unnest([health_segment, 'All']) AS segments(segment),
     unnest([score_confidence, 'All']) AS confidences(confidence),
     unnest([next_best_action, 'All']) AS actions(action)
WINDOW selection AS (PARTITION BY segment, confidence, action ORDER BY priority_score DESC NULLS LAST)
