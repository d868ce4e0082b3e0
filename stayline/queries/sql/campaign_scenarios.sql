-- needs: contact_queue
SELECT 'Top ' || share || '%' AS scenario,
       count(position) AS customers_targeted,
       round(coalesce(sum(final_action_cost), 0), 2) AS total_action_cost,
       round(coalesce(sum(expected_clv_saved), 0), 2) AS expected_clv_saved,
       round(coalesce(sum(expected_net_value), 0), 2) AS expected_net_value,
       round(avg(expected_roi), 4) AS avg_expected_roi,
       round(avg(churn_probability), 4) AS avg_churn_probability
FROM unnest([5, 10, 20]) AS shares(share)
LEFT JOIN contact_queue ON position <= greatest(1, share * eligible // 100)
GROUP BY share
