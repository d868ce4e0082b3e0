-- needs: health_history
SELECT later.snapshot_date,
       coalesce(earlier.health_segment, 'New') AS from_segment,
       later.health_segment AS to_segment,
       count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY later.snapshot_date, from_segment) AS share,
       sum(later.clv) AS total_clv
FROM health_history later
LEFT JOIN health_history earlier
       ON earlier.customer_id = later.customer_id
      AND earlier.snapshot_date = later.snapshot_date - INTERVAL 1 MONTH
WHERE later.snapshot_date >= DATE '2025-05-01'
GROUP BY later.snapshot_date, from_segment, to_segment
