-- needs: scored_messages, conversation_threads
SELECT root_id,
       count(*) FILTER (inbound) AS inbound_messages,
       count(*) FILTER (NOT inbound) AS company_messages,
       count(DISTINCT author_id) FILTER (inbound) AS customers,
       min(created_at) FILTER (inbound) AS opened_at,
       CASE WHEN max(created_at) FILTER (NOT inbound) >= opened_at
            THEN date_diff('second', opened_at, max(created_at) FILTER (NOT inbound)) / 3600
       END AS resolution_hours,
       first(sentiment_score ORDER BY created_at, tweet_id) FILTER (inbound) AS opening_sentiment,
       last(sentiment_score ORDER BY created_at, tweet_id) FILTER (inbound) AS closing_sentiment
FROM scored_messages JOIN conversation_threads USING (tweet_id)
WHERE root_id IS NOT NULL
GROUP BY root_id
HAVING bool_or(inbound)
