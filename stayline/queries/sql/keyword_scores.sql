-- The score of every distinct text in the feeds and the message log.
WITH texts AS (
    SELECT text FROM support_tickets
    UNION SELECT text FROM social_mentions
    UNION SELECT text FROM message_log
), hits AS (
    SELECT text,
           len([w FOR w IN ['great', 'satisfied', 'quickly', 'fast', 'solved']
                IF contains(lower(text), w)])::INTEGER AS positive_hits,
           len([w FOR w IN ['terrible', 'slow', 'unresolved', 'disappointed', 'bugs']
                IF contains(lower(text), w)])::INTEGER AS negative_hits
    FROM texts
)
SELECT *,
       (positive_hits - negative_hits) / greatest(positive_hits + negative_hits, 1)
           AS sentiment_score
FROM hits
