-- needs: keyword_sentiment
SELECT DISTINCT
       customer_id,
       date,
       count(*) OVER (PARTITION BY customer_id, date) AS texts,
       round(avg(sentiment_score) OVER lifetime, 9) AS sentiment_mean,
       round(avg(sentiment_score) OVER recent, 9) AS sentiment_recent_mean,
       round(sentiment_recent_mean - sentiment_mean, 9) AS sentiment_trend
FROM keyword_sentiment
WHERE customer_id IS NOT NULL
WINDOW lifetime AS (PARTITION BY customer_id ORDER BY date),
       recent AS (PARTITION BY customer_id ORDER BY date RANGE INTERVAL 30 DAYS PRECEDING)
