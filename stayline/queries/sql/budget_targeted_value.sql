-- needs: customer_actions
WITH queue AS (
    SELECT *,
           sum(final_action_cost) OVER (ORDER BY priority_score DESC NULLS LAST) AS cumulative_cost
    FROM customer_actions
)
SELECT budget,
       count(customer_id) AS customers_targeted,
       coalesce(sum(final_action_cost), 0) AS total_action_cost,
       coalesce(sum(expected_net_value), 0) AS targeted_net_value
FROM range(5000, 100001, 5000) AS budgets(budget) LEFT JOIN queue ON cumulative_cost <= budget
GROUP BY budget
