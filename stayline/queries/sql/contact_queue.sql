-- The customers worth contacting, in priority order.
-- needs: customer_actions
SELECT *,
       count(*) OVER () AS eligible,
       row_number() OVER queue AS position,
       sum(final_action_cost) OVER queue AS cumulative_cost,
       sum(expected_net_value) OVER queue AS cumulative_net_value
FROM customer_actions
WHERE expected_net_value > 0
WINDOW queue AS (ORDER BY priority_score DESC, customer_id)
