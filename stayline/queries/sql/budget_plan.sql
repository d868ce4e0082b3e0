-- needs: contact_queue
SELECT budget::BIGINT AS budget,
       count(position) AS customers_targeted,
       coalesce(max(cumulative_cost), 0) AS total_action_cost,
       coalesce(sum(expected_clv_saved), 0) AS expected_clv_saved,
       coalesce(max(cumulative_net_value), 0) AS expected_net_value,
       coalesce(avg(expected_roi), 0) AS avg_expected_roi
FROM unnest([5000, 10000, 25000, 50000, 100000]) AS budgets(budget)
LEFT JOIN contact_queue ON cumulative_cost <= budget
GROUP BY budget
