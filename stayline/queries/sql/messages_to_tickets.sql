-- needs: clean_messages
SELECT 'TW-' || author_id AS customer_id, created_at::DATE AS date, text, 'twitter' AS channel,
       24::DOUBLE AS resolution_time_hours, author_id AS author
FROM clean_messages
WHERE inbound
