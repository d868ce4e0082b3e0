-- needs: customer_actions, customer_value, customer_features
SELECT a.*, intervention_cost, retention_uplift_prob, sentiment_mean
FROM customer_actions a
JOIN customer_value USING (customer_id)
JOIN customer_features USING (customer_id)
