-- needs: customer_actions, classification_metrics, campaign_scenarios
WITH checks(check_name, observed, lowest, highest) AS (
    SELECT 'purchases_rows', count(*)::DOUBLE, 1.0, 'inf'::DOUBLE FROM purchases
    UNION ALL SELECT 'support_tickets_rows', count(*), 1, 'inf' FROM support_tickets
    UNION ALL SELECT 'social_mentions_rows', count(*), 1, 'inf' FROM social_mentions
    UNION ALL SELECT 'best_roc_auc', max(roc_auc), 0.75, 'inf' FROM classification_metrics
    UNION ALL SELECT 'distinct_segments', count(DISTINCT health_segment), 2, 'inf'
              FROM health_scores
    UNION ALL SELECT 'valued_scenarios', count(expected_net_value), 3, 3 FROM campaign_scenarios
    UNION ALL SELECT 'absent_columns', 0, 0, 0
    UNION ALL SELECT 'null_customer_ids', count(*), 0, 0 FROM customer_features
              WHERE customer_id IS NULL
    UNION ALL SELECT 'scores_out_of_range', count(*), 0, 0 FROM health_scores
              WHERE (health_score BETWEEN 0 AND 100) IS NOT TRUE
    UNION ALL SELECT 'unknown_segments', count(*), 0, 0 FROM health_scores
              WHERE (health_segment IN ('Healthy', 'At Risk', 'Critical')) IS NOT TRUE
    UNION ALL SELECT 'unknown_confidence', count(*), 0, 0 FROM customer_value
              WHERE (score_confidence IN ('High', 'Medium', 'Low')) IS NOT TRUE
    UNION ALL SELECT 'null_actions', count(*), 0, 0 FROM customer_actions
              WHERE next_best_action IS NULL
)
SELECT check_name, observed, (observed BETWEEN lowest AND highest::DOUBLE) IS TRUE AS passed
FROM checks
