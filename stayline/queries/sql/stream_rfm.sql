-- needs: rfm_base
SELECT customer_id, last_purchase, frequency, monetary_total, monetary_avg, recency_days
FROM rfm_base
