WITH migrated AS (SELECT * EXCLUDE copied_at FROM user_pageviews_copy),
damaged AS (
    SELECT DISTINCT date_trunc('month', created_date) AS created_month, true AS is_damaged
    FROM (
        (FROM user_pageviews EXCEPT ALL FROM migrated)
        UNION ALL
        (FROM migrated EXCEPT ALL FROM user_pageviews)
    )
)
SELECT h.*, is_damaged IS NOT NULL AS recopied
FROM user_pageviews h
LEFT JOIN damaged ON created_month IS NOT DISTINCT FROM date_trunc('month', h.created_date)
