-- needs: customer_actions
SELECT coalesce(a.health_segment, 'All') AS health_segment,
       coalesce(a.score_confidence, 'All') AS score_confidence,
       coalesce(a.next_best_action, 'All') AS next_best_action,
       coalesce(a.top_driver, 'All') AS top_driver,
       list_count([a.health_segment, a.score_confidence, a.next_best_action, a.top_driver])::INTEGER
           AS level,
       count(*) AS customers,
       sum(expected_net_value) AS total_expected_net_value
FROM customer_actions a
GROUP BY CUBE (a.health_segment, a.score_confidence, a.next_best_action, a.top_driver)
HAVING count(*) > 0
