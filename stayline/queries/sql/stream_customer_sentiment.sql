-- needs: customer_sentiment, all_texts
SELECT *
FROM (SELECT customer_id, count(*) AS texts FROM all_texts GROUP BY customer_id)
JOIN customer_sentiment USING (customer_id)
