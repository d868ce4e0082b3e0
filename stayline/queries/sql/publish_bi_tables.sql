-- needs: customer_actions, classification_metrics, campaign_scenarios, transactions_summary
WITH published(table_name, column_count, control) AS (
    SELECT 'HealthScores', 9, list(health_score) FROM health_scores
    UNION ALL SELECT 'Features', 18, list(clv) FROM customer_features
    UNION ALL SELECT 'ModelMetrics', 5, list(roc_auc) FROM classification_metrics
    UNION ALL SELECT 'CustomerValue', 11, list(expected_net_value) FROM customer_value
    UNION ALL SELECT 'CustomerActions', 14, list(final_action_cost) FROM customer_actions
    UNION ALL SELECT 'CampaignScenarios', 7, list(expected_net_value) FROM campaign_scenarios
    UNION ALL SELECT 'TransactionsSummary', 3, list(total_spend) FROM transactions_summary
)
SELECT table_name,
       coalesce(len(control), 0) AS row_count,
       column_count,
       coalesce(list_sum([x FOR x IN control IF isfinite(x)]), 0) AS control_total
FROM published
