-- needs: scaled_customers
WITH flagged AS (
    SELECT DISTINCT
           dense_rank() OVER downwards AS position,
           churn_probability AS threshold,
           count(*) FILTER (churned = 1) OVER downwards AS true_positives,
           count(*) FILTER (churned = 0) OVER downwards AS false_positives
    FROM scaled_customers
    WHERE churn_probability IS NOT NULL
    WINDOW downwards AS (ORDER BY churn_probability DESC)
)
SELECT *,
       true_positives / (true_positives + false_positives) AS "precision",
       coalesce(true_positives / nullif(max(true_positives) OVER (), 0), 0) AS recall,
       coalesce(false_positives / nullif(max(false_positives) OVER (), 0), 0)
           AS false_positive_rate,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM flagged
