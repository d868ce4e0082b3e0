-- needs: customer_view
SELECT coalesce(v.health_segment, 'All') AS health_segment,
       coalesce(v.score_confidence, 'All') AS score_confidence,
       coalesce(v.next_best_action, 'All') AS next_best_action,
       count(DISTINCT customer_id) AS total_customers,
       avg(health_score) AS avg_health_score,
       count(*) FILTER (v.health_segment = 'At Risk') AS at_risk_customers,
       count(*) FILTER (v.health_segment = 'Critical') AS critical_customers,
       at_risk_customers / total_customers AS at_risk_share,
       critical_customers / total_customers AS critical_share,
       sum(v.expected_net_value) AS expected_net_value,
       sum(v.expected_clv_saved) AS expected_clv_saved,
       sum(intervention_cost) AS total_action_cost,
       coalesce(sum(v.expected_net_value) / nullif(total_action_cost, 0), 0) AS campaign_roi,
       coalesce(total_action_cost / nullif(count(*) FILTER (v.expected_net_value > 0), 0), 0)
           AS cost_per_saved_customer,
       coalesce(sum(v.expected_net_value) FILTER (v.score_confidence = 'High'), 0)
           AS high_confidence_net_value
FROM customer_view v
GROUP BY CUBE (v.health_segment, v.score_confidence, v.next_best_action)
HAVING count(*) > 0
