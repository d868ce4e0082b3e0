-- needs: model_sentiment, keyword_scores
SELECT source,
       CASE sign(k.sentiment_score) WHEN 1 THEN 'positive' WHEN 0 THEN 'neutral' ELSE 'negative' END
           AS keyword_class,
       label AS model_label,
       count(*) AS texts,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share,
       avg(k.sentiment_score) AS avg_keyword_score,
       avg(m.sentiment_score) AS avg_model_score
FROM model_sentiment m JOIN keyword_scores k ON m.text IS NOT DISTINCT FROM k.text
GROUP BY source, keyword_class, model_label
