-- needs: contact_queue
SELECT customer_id, position, next_best_action, final_action_cost, expected_net_value,
       cumulative_cost, cumulative_net_value,
       [b FOR b IN [5000, 10000, 25000, 50000, 100000] IF b >= cumulative_cost][1]::BIGINT
           AS smallest_budget
FROM contact_queue
