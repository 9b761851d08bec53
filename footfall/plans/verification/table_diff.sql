WITH both_sides AS (
    SELECT *, true AS is_left FROM user_pageviews
    UNION ALL
    SELECT * EXCLUDE copied_at, false FROM user_pageviews_copy
)
SELECT email, page_view, created_date, last_active,
       count(*) FILTER (is_left) AS left_rows,
       count(*) FILTER (NOT is_left) AS right_rows
FROM both_sides
GROUP BY email, page_view, created_date, last_active
HAVING left_rows <> right_rows
