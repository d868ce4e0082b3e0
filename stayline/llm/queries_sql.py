"""What two of the queries return, stated a second time as plain DuckDB SQL to compare them with."""

ARCHIVED_PAGES = """
WITH digested AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, payload_bytes,
    -- Five hex digits make four of base32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(hex, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) % 32
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM digested
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size
    FROM texts WHERE item_id NOTNULL AND len(words) > 0
),
windows AS MATERIALIZED (
    SELECT doc_id, item_id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([
            array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)
        ]) AS phrase
    FROM texts, sizes
    WHERE doc_id NOTNULL OR size = least(len(words), 10)
),
hits AS (
    SELECT own.doc_id, item.item_id, unnest(range(own.start, own.start + own.size)) AS place
    FROM windows AS own JOIN windows AS item USING (phrase)
    WHERE own.doc_id NOTNULL AND item.item_id NOTNULL
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id::TEXT)) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    places NOTNULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
WHERE doc_id NOTNULL
"""
