SELECT 'purchases' AS source, customer_id, date, received_at FROM purchases
UNION ALL SELECT 'support_tickets', customer_id, date, received_at FROM support_tickets
UNION ALL SELECT 'social_mentions', customer_id, date, received_at FROM social_mentions
