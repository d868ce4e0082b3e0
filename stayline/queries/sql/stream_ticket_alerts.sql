-- needs: keyword_sentiment, high_value_customers
SELECT DISTINCT customer_id, date, text, sentiment_score, clv
FROM keyword_sentiment JOIN high_value_customers USING (customer_id)
WHERE source = 'support_tickets' AND sentiment_score <= -0.2
