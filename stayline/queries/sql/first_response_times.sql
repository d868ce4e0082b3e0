-- needs: clean_messages
WITH waits AS (
    SELECT q.author_id, min(date_diff('second', q.created_at, a.created_at)) / 3600 AS wait
    FROM clean_messages q
    LEFT JOIN clean_messages a
           ON a.in_response_to_tweet_id = q.tweet_id
          AND NOT a.inbound AND a.created_at >= q.created_at
    WHERE q.inbound
    GROUP BY q.tweet_id, q.author_id
)
SELECT 'TW-' || author_id AS customer_id, count(*) AS messages, count(wait) AS answered,
       avg(wait) AS avg_wait_hours, max(wait) AS max_wait_hours
FROM waits
GROUP BY author_id
