WITH RECURSIVE links AS (
    SELECT DISTINCT tweet_id, in_response_to_tweet_id AS parent FROM message_log
), descended AS (
    SELECT tweet_id, tweet_id AS root_id, 0 AS depth, parent IS NOT NULL AS root_is_orphan
    FROM links
    WHERE parent IS NULL OR parent NOT IN (SELECT tweet_id FROM links)
    UNION ALL
    SELECT links.tweet_id, root_id, depth + 1, root_is_orphan
    FROM links JOIN descended ON links.parent = descended.tweet_id
)
SELECT tweet_id, root_id, depth, root_is_orphan,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM links LEFT JOIN descended USING (tweet_id)
