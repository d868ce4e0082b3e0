-- needs: scaled_customers
WITH ranked AS (
    SELECT churned = 1 AS is_churned,
           churn_probability >= 0.5 AS is_flagged,
           rank() OVER (ORDER BY churn_probability)
               + (count(*) OVER (PARTITION BY churn_probability) - 1) / 2 AS mid_rank
    FROM scaled_customers
    WHERE churn_probability IS NOT NULL
), counts AS (
    SELECT count(*) FILTER (is_churned) AS positives,
           count(*) FILTER (NOT is_churned) AS negatives,
           count(*) FILTER (is_flagged) AS flagged,
           count(*) FILTER (is_flagged AND is_churned) AS hits,
           sum(mid_rank) FILTER (is_churned) AS rank_sum
    FROM ranked
)
SELECT 'risk_scores' AS model,
       (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc,
       coalesce(hits / nullif(flagged, 0), 0) AS "precision",
       coalesce(hits / nullif(positives, 0), 0) AS recall,
       coalesce(2 * hits / nullif(flagged + positives, 0), 0) AS f1
FROM counts
