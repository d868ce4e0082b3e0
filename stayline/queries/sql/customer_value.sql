-- needs: health_scores, customer_features
WITH volumes AS (
    SELECT customer_id, ticket_volume + social_mentions_count + frequency AS volume
    FROM customer_features
)
SELECT customer_id, health_segment, health_score, churn_probability, clv,
       CASE health_segment WHEN 'Critical' THEN 45 WHEN 'At Risk' THEN 20 ELSE 8 END::DOUBLE
           AS intervention_cost,
       least(0.45, greatest(0.02,
           CASE health_segment WHEN 'Critical' THEN 0.22 WHEN 'At Risk' THEN 0.16 ELSE 0.06 END
           + least(0.08, greatest(-0.05, -0.10 * sentiment_mean)))) AS retention_uplift_prob,
       coalesce(churn_probability * retention_uplift_prob * clv, 0) AS expected_clv_saved,
       expected_clv_saved - intervention_cost AS expected_net_value,
       expected_net_value / intervention_cost AS expected_roi,
       CASE WHEN volume >= (SELECT quantile_cont(volume, 0.66) FROM volumes) THEN 'High'
            WHEN volume >= (SELECT quantile_cont(volume, 0.33) FROM volumes) THEN 'Medium'
            ELSE 'Low' END AS score_confidence
FROM health_scores JOIN volumes USING (customer_id)
