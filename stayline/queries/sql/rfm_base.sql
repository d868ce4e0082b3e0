WITH bought AS (
    SELECT customer_id,
           max(date) AS last_purchase,
           count(amount) FILTER (NOT isnan(amount)) AS frequency,
           coalesce(sum(amount) FILTER (NOT isnan(amount)), 0) AS monetary_total,
           avg(amount) FILTER (NOT isnan(amount)) AS monetary_avg
    FROM purchases
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), asked AS (
    SELECT customer_id,
           count(text) AS tickets,
           avg(resolution_time_hours) FILTER (NOT isnan(resolution_time_hours)) AS hours
    FROM support_tickets
    GROUP BY customer_id
), posted AS (
    SELECT customer_id, count(text) AS mentions FROM social_mentions GROUP BY customer_id
)
SELECT bought.*,
       date_diff('day', last_purchase, DATE '2026-03-01') AS recency_days,
       coalesce(tickets, 0) AS ticket_volume,
       coalesce(hours, 0) AS resolution_time_avg,
       coalesce(mentions, 0) AS social_mentions_count
FROM bought LEFT JOIN asked USING (customer_id) LEFT JOIN posted USING (customer_id)
