-- needs: keyword_sentiment
SELECT DISTINCT customer_id, t.date AS ticket_date, c.date AS complaint_date,
       (c.date - t.date)::INTEGER AS days_between
FROM support_tickets t JOIN keyword_sentiment c USING (customer_id)
WHERE c.source = 'social_mentions' AND c.sentiment_score < 0 AND c.date - t.date BETWEEN 0 AND 7
