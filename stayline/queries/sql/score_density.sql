-- needs: health_scores
WITH grid AS (
    SELECT unnest(range(1, 201))::INTEGER AS point,
           min(health_score) AS lo,
           max(health_score) AS hi,
           stddev_samp(health_score) * pow(count(*), -0.2) AS h
    FROM health_scores
    HAVING min(health_score) < max(health_score)
), estimates AS (
    SELECT point,
           lo + (point - 1) * (hi - lo) / 199 AS score,
           count(*) * (hi - lo) / 30 AS scale,
           avg(exp(-pow((lo + (point - 1) * (hi - lo) / 199 - health_score) / h, 2) / 2))
               / (h * sqrt(2 * pi())) AS estimate
    FROM grid JOIN health_scores ON health_score BETWEEN lo AND hi
    GROUP BY point, lo, hi, h
)
SELECT point, score, if(estimate < 1e-12, 0, estimate) AS density, density * scale AS scaled_count
FROM estimates
