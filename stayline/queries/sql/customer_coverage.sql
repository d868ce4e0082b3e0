-- needs: all_events
WITH known AS (
    SELECT bool_or(source = 'purchases') IS TRUE AS has_purchases,
           bool_or(source = 'support_tickets') IS TRUE AS has_tickets,
           bool_or(source = 'social_mentions') IS TRUE AS has_mentions,
           bool_or(risk BETWEEN 0 AND 1) IS TRUE AS has_risk,
           count(source) AS events
    FROM all_events FULL JOIN risk_scores USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT * EXCLUDE (events), count(*) AS customers, sum(events)::BIGINT AS event_rows
FROM known
GROUP BY ALL
