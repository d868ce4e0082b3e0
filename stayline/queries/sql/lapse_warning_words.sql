-- needs: all_texts
WITH outcomes AS (
    SELECT customer_id, NOT bool_or(date BETWEEN '2025-12-02' AND '2026-03-01') AS lapsed
    FROM purchases
    GROUP BY customer_id
    HAVING min(date) <= '2025-12-01'
), used AS (
    SELECT DISTINCT customer_id, lapsed,
           -- Unicode lowers the dotted capital I to two code points, and DuckDB to one.
           unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '\p{L}+')) AS token
    FROM all_texts JOIN outcomes USING (customer_id)
    WHERE date <= '2025-12-01'
), cells AS (
    SELECT token,
           count(*) FILTER (lapsed) AS lapsed_writers,
           count(*) FILTER (NOT lapsed) AS retained_writers,
           lapsed_writers + 0.5::DOUBLE AS a,
           retained_writers + 0.5::DOUBLE AS b,
           (SELECT count(DISTINCT customer_id) FROM used WHERE lapsed) + 1 - a AS c,
           (SELECT count(DISTINCT customer_id) FROM used WHERE NOT lapsed) + 1 - b AS d,
           len([w FOR w IN ['great', 'satisfied', 'quickly', 'fast', 'solved']
                IF contains(token, w)]) AS positive,
           len([w FOR w IN ['terrible', 'slow', 'unresolved', 'disappointed', 'bugs']
                IF contains(token, w)]) AS negative
    FROM used
    GROUP BY token
)
SELECT token, lapsed_writers, retained_writers,
       a * d / (b * c) AS odds_ratio,
       ln(odds_ratio) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS z_score,
       (positive - negative) / greatest(positive + negative, 1) AS keyword_score
FROM cells
