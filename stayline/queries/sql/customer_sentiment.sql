-- needs: keyword_sentiment
SELECT customer_id,
       round(avg(sentiment_score), 9) AS sentiment_mean,
       min(sentiment_score) AS sentiment_min,
       max(sentiment_score) AS sentiment_max,
       coalesce(round(avg(sentiment_score) FILTER (date >= cutoff), 9), sentiment_mean)
           AS sentiment_recent_mean,
       round(sentiment_recent_mean - sentiment_mean, 9) AS sentiment_trend
FROM (SELECT *, max(date) OVER () - 30 AS cutoff FROM keyword_sentiment)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
