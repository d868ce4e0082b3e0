-- needs: customer_value
SELECT count(DISTINCT customer_id) AS total_customers,
       coalesce(sum(expected_clv_saved), 0) AS expected_clv_saved,
       coalesce(sum(expected_net_value), 0) AS expected_net_value,
       avg(expected_roi) AS avg_expected_roi
FROM customer_value
