WITH events AS (
    SELECT 'purchases' AS source, customer_id, date, received_at,
           isfinite(amount) IS NOT TRUE AS is_unusable,
           row_number() OVER (PARTITION BY customer_id, date, amount, product, purchase_freq_hint)
               AS copy
    FROM purchases
    UNION ALL
    SELECT 'support_tickets', customer_id, date, received_at,
           regexp_matches(text, '[^\t-\r\x{85}\p{Z}]') IS NOT TRUE,
           row_number() OVER (
               PARTITION BY customer_id, date, text, channel, resolution_time_hours, author)
    FROM support_tickets
    UNION ALL
    SELECT 'social_mentions', customer_id, date, received_at,
           regexp_matches(text, '[^\t-\r\x{85}\p{Z}]') IS NOT TRUE,
           row_number() OVER (PARTITION BY customer_id, date, platform, text)
    FROM social_mentions
)
SELECT source,
       date_trunc('month', date)::DATE AS month,
       count(*) AS row_count,
       count(*) FILTER (customer_id IS NULL) AS null_ids,
       count(*) FILTER (NOT regexp_full_match(customer_id, 'CUST-[0-9]+')) AS odd_ids,
       count(*) FILTER (is_unusable) AS unusable_values,
       count(*) FILTER (copy > 1) AS repeated_rows,
       count(*) FILTER ((received_at AT TIME ZONE 'UTC')::DATE > date + 1) AS late_rows,
       count(*) FILTER (date > DATE '2026-03-01') AS future_rows
FROM events
GROUP BY source, month
