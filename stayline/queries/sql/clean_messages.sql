WITH parsed AS (
    SELECT tweet_id,
           author_id,
           CASE lower(inbound) WHEN 'true' THEN true WHEN 'false' THEN false END AS inbound,
           CASE WHEN regexp_full_match(
                    created_at, '[A-Z][a-z]{2} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}')
                THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC'
           END AS created_at,
           regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text,
           in_response_to_tweet_id
    FROM message_log
)
SELECT *
FROM parsed
WHERE author_id IS NOT NULL AND inbound IS NOT NULL AND created_at IS NOT NULL AND text <> ''
