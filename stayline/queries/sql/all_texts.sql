SELECT 'support_tickets' AS source, customer_id, date, text, channel AS outlet FROM support_tickets
UNION ALL
SELECT 'social_mentions', customer_id, date, text, platform FROM social_mentions
