-- needs: scored_messages
SELECT tweet_id, 'TW-' || author_id AS customer_id, created_at::DATE AS date, text, sentiment_score
FROM scored_messages
WHERE inbound
