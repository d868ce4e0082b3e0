-- needs: scaled_customers
WITH signs AS (
    SELECT customer_id,
           [sign FOR sign IN [
               CASE WHEN churn_probability >= 0.60 THEN 'High churn probability' END,
               CASE WHEN sentiment_mean <= -0.2 THEN 'Negative sentiment' END,
               CASE WHEN recency_days >= 90 THEN 'Low purchase recency' END,
               CASE WHEN ticket_volume >= 6 THEN 'High ticket volume' END,
               CASE WHEN social_mentions_count >= 6 THEN 'High social complaint activity' END
           ] IF sign IS NOT NULL] AS shown
    FROM scaled_customers
)
SELECT customer_id,
       if(len(shown) = 0, 'Stable behavior', array_to_string(shown[1:3], '; ')) AS top_driver
FROM signs
