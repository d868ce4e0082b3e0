-- needs: customer_actions
WITH selections AS (
    UNPIVOT (SELECT *, 'All' AS "All" FROM customer_actions)
    ON "All", health_segment, score_confidence, next_best_action
    INTO NAME slicer VALUE slicer_value
), ranked AS (
    SELECT *,
           rank() OVER (selection ORDER BY priority_score DESC NULLS LAST)
               <= count(*) OVER selection // 10 AS on_top
    FROM selections
    WINDOW selection AS (PARTITION BY slicer, slicer_value)
)
SELECT slicer, slicer_value,
       count(*) AS customers,
       count(*) FILTER (on_top) AS customers_selected,
       coalesce(sum(expected_net_value) FILTER (on_top), 0) AS top_decile_net_value
FROM ranked
GROUP BY ALL
