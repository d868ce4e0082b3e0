-- needs: customer_features, customer_value
SELECT count(*) AS customers,
       CASE WHEN count(*) > 0
            THEN greatest(avg((recency_days > 90 AND sentiment_mean < -0.15)::INTEGER), 0.03)
       END AS base_churn_rate,
       quantile_cont(recency_days, 0.5) AS recency_median,
       quantile_cont(ticket_volume + social_mentions_count + frequency, 0.33) AS volume_q33,
       quantile_cont(ticket_volume + social_mentions_count + frequency, 0.66) AS volume_q66,
       quantile_cont(v.clv, 0.75) AS clv_p75,
       quantile_cont(expected_roi, 0.75) AS roi_p75,
       max(expected_net_value) AS max_net_value
FROM customer_features JOIN customer_value v USING (customer_id)
