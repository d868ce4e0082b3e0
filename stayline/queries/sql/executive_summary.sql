-- needs: strategic_summary, budget_plan, action_mix
SELECT s.strategic_segment AS top_strategic_segment,
       s.total_expected_net_value AS top_segment_net_value,
       b.budget AS best_budget,
       b.expected_net_value AS best_budget_net_value,
       m.next_best_action AS most_valuable_action,
       m.total_expected_net_value AS action_net_value
FROM (SELECT * FROM budget_plan ORDER BY expected_net_value DESC, budget LIMIT 1) b
LEFT JOIN strategic_summary s ON s.position = 1
LEFT JOIN action_mix m ON m.position = 1
