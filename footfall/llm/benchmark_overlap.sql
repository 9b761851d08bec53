WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no,
           is_item,
           id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT row_no,
           is_item,
           id,
           width,
           unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
               AS phrase
    FROM texts, widths
    WHERE NOT is_item OR width = least(len(words), 10)
),
hit_words AS (
    SELECT d.row_no, b.id AS item_id, unnest(range(d.start, d.start + d.width)) AS place
    FROM windows d
    JOIN windows b USING (phrase)
    WHERE b.is_item AND NOT d.is_item
)
SELECT any_value(id) AS doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
           AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts
LEFT JOIN hit_words USING (row_no)
WHERE NOT is_item
GROUP BY row_no
