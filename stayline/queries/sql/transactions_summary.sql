-- needs: rfm_base
SELECT customer_id, monetary_total AS total_spend, frequency AS purchases FROM rfm_base
