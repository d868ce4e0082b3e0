-- needs: all_texts, keyword_scores
WITH windowed AS (
    SELECT source, coalesce(lower(outlet), 'unknown') AS outlet, sentiment_score,
           date + unnest(range(31))::INTEGER AS window_end
    FROM all_texts t JOIN keyword_scores k ON t.text IS NOT DISTINCT FROM k.text
)
SELECT source, outlet, window_end,
       count(*) AS texts,
       count(*) FILTER (sentiment_score < 0) AS negative_texts,
       round(avg(sentiment_score), 9) AS sentiment_mean
FROM windowed
GROUP BY ALL
