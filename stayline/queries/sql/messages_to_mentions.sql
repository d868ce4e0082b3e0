-- needs: messages_to_tickets
SELECT customer_id, date, channel AS platform, text FROM messages_to_tickets
