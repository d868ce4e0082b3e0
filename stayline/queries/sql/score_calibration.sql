-- needs: scaled_customers
SELECT bin::INTEGER AS bin,
       count(churned) AS customers,
       count(*) FILTER (churned = 1) AS churned_customers,
       avg(churn_probability) AS avg_risk,
       avg(churned) AS churn_rate,
       avg(pow(churn_probability - churned, 2)) AS brier_score
FROM range(1, 11) AS bins(bin)
LEFT JOIN scaled_customers
       ON churn_probability >= (bin - 1) / 10 AND (churn_probability < bin / 10 OR bin = 10)
GROUP BY bin
