-- needs: model_sentiment, customer_sentiment
SELECT customer_id,
       round(avg(sentiment_score), 9) AS sentiment_mean,
       min(sentiment_score) AS sentiment_min,
       max(sentiment_score) AS sentiment_max,
       coalesce(round(avg(sentiment_score) FILTER (date >= cutoff), 9), sentiment_mean)
           AS sentiment_recent_mean,
       round(sentiment_recent_mean - sentiment_mean, 9) AS sentiment_trend,
       'model' AS engine
FROM (SELECT *, max(date) OVER () - 30 AS cutoff FROM model_sentiment)
WHERE customer_id IS NOT NULL AND EXISTS (FROM sentiment_weights)
GROUP BY customer_id
UNION ALL
SELECT *, 'keyword_fallback' FROM customer_sentiment WHERE NOT EXISTS (FROM sentiment_weights)
