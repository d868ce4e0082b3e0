-- needs: sliced_worklists
WITH sized AS (
    SELECT *,
           priority_rank <= count(*) OVER (
               PARTITION BY health_segment, score_confidence, next_best_action) // 10 AS on_top
    FROM sliced_worklists
), tried AS (
    SELECT *, cumulative_cost <= budget AS fits
    FROM sized, range(5000, 100001, 5000) AS budgets(budget)
)
SELECT health_segment, score_confidence, next_best_action, budget,
       count(*) AS customers,
       count(*) FILTER (fits) AS customers_targeted,
       coalesce(sum(final_action_cost) FILTER (fits), 0) AS total_action_cost,
       coalesce(sum(expected_net_value) FILTER (fits), 0) AS targeted_net_value,
       coalesce(max(priority_rank) FILTER (fits), 0) AS last_rank,
       count(*) FILTER (on_top) AS top_decile_customers,
       coalesce(sum(expected_net_value) FILTER (on_top), 0) AS top_decile_net_value
FROM tried
GROUP BY ALL
