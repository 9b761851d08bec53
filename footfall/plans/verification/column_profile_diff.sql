WITH cells AS (
    SELECT is_left,
           unnest(['email', 'page_view', 'created_date', 'last_active']) AS column_name,
           unnest([email, page_view::TEXT, created_date::TEXT, last_active::TEXT]) AS cell
    FROM (
        SELECT *, true AS is_left FROM user_pageviews
        UNION ALL BY NAME
        SELECT *, false AS is_left FROM user_pageviews_copy
    )
)
SELECT column_name,
       count(*) FILTER (is_left) AS left_rows,
       count(*) FILTER (NOT is_left) AS right_rows,
       count(*) FILTER (is_left AND cell IS NULL) AS left_nulls,
       count(*) FILTER (NOT is_left AND cell IS NULL) AS right_nulls,
       count(DISTINCT cell) FILTER (is_left) AS left_distinct,
       count(DISTINCT cell) FILTER (NOT is_left) AS right_distinct
FROM (VALUES ('email'), ('page_view'), ('created_date'), ('last_active')) listed(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
