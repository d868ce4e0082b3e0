-- needs: customer_actions
SELECT next_best_action,
       count(*) AS customers,
       sum(expected_net_value) AS total_expected_net_value,
       avg(expected_roi) AS avg_expected_roi,
       row_number() OVER (ORDER BY sum(expected_net_value) DESC, next_best_action)::INTEGER
           AS position
FROM customer_actions
GROUP BY next_best_action
