-- needs: all_texts
WITH tokens AS (
    SELECT text, unnest(regexp_extract_all(lower(text), '\p{L}+')[1:512]) AS token
    FROM (SELECT DISTINCT text FROM all_texts)
), odds AS (
    SELECT text, sum(weight) / 1000 AS z
    FROM tokens JOIN sentiment_weights USING (token)
    GROUP BY text
)
SELECT source, customer_id, date, text,
       if(z < 0, 'NEGATIVE', 'POSITIVE') AS label,
       1 / (1 + exp(-abs(coalesce(z, 0)))) AS confidence,
       if(z < 0, -confidence, confidence) AS sentiment_score
FROM all_texts LEFT JOIN odds USING (text)
