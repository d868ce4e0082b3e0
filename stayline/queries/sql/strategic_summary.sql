-- needs: strategic_segments, customer_actions
SELECT strategic_segment, next_best_action,
       count(*) AS customers,
       avg(churn_probability) AS avg_churn_probability,
       avg(expected_net_value) AS avg_expected_net_value,
       sum(expected_net_value) AS total_expected_net_value,
       avg(final_action_cost) AS avg_action_cost,
       row_number() OVER (
           ORDER BY sum(expected_net_value) DESC, strategic_segment, next_best_action
       )::INTEGER AS position
FROM customer_actions JOIN strategic_segments USING (customer_id)
GROUP BY strategic_segment, next_best_action
