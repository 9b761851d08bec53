WITH original AS (FROM user_pageviews),
migrated AS (SELECT * EXCLUDE copied_at FROM user_pageviews_copy),
differing AS (
    SELECT DISTINCT email
    FROM (
        (FROM original EXCEPT ALL FROM migrated) UNION ALL (FROM migrated EXCEPT ALL FROM original)
    )
),
sized AS (
    SELECT d.email, coalesce(l.n, 0) AS left_rows, coalesce(r.n, 0) AS right_rows
    FROM differing d
    LEFT JOIN (SELECT email, count(*) AS n FROM original GROUP BY email) l
        ON d.email IS NOT DISTINCT FROM l.email
    LEFT JOIN (SELECT email, count(*) AS n FROM migrated GROUP BY email) r
        ON d.email IS NOT DISTINCT FROM r.email
),
cells AS (
    SELECT s.email,
           unnest(['page_view', 'created_date', 'last_active']) AS finding,
           unnest([l.page_view::TEXT, l.created_date::TEXT, l.last_active::TEXT]) AS left_value,
           unnest([r.page_view::TEXT, r.created_date::TEXT, r.last_active::TEXT]) AS right_value,
           left_rows, right_rows
    FROM sized s
    JOIN original l ON s.email IS NOT DISTINCT FROM l.email
    JOIN migrated r ON s.email IS NOT DISTINCT FROM r.email
    WHERE left_rows = 1 AND right_rows = 1
)
SELECT * FROM cells WHERE left_value IS DISTINCT FROM right_value
UNION ALL
SELECT email,
       CASE
           WHEN right_rows = 0 THEN 'left_only'
           WHEN left_rows = 0 THEN 'right_only'
           ELSE 'repeated_key'
       END,
       NULL, NULL, left_rows, right_rows
FROM sized
WHERE left_rows <> 1 OR right_rows <> 1
