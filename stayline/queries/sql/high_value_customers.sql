-- needs: customer_features
SELECT customer_id, clv
FROM customer_features
WHERE round(clv, 6) >= (SELECT round(quantile_cont(clv, 0.75), 6) FROM customer_features)
