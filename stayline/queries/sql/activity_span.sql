-- needs: clean_messages
SELECT 'TW-' || author_id AS customer_id,
       count(*) AS interactions,
       min(created_at) AS first_at,
       max(created_at) AS last_at,
       date_diff('second', first_at, last_at) // 86400 AS span_days
FROM clean_messages
WHERE inbound
GROUP BY author_id
