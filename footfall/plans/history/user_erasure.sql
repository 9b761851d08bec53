WITH mentions AS (
    SELECT email, 'request' AS origin FROM account_changes WHERE kind = 'erase'
    UNION ALL SELECT email, 'history' FROM user_pageviews
    UNION ALL SELECT email, 'page_history' FROM user_page_history
    UNION ALL SELECT email, 'view' FROM page_views
)
SELECT lower(trim(email, ' ')) AS email,
       count(*) FILTER (origin = 'request') AS requests,
       count(*) FILTER (origin = 'history') AS history_rows,
       count(*) FILTER (origin = 'page_history') AS page_history_rows,
       count(*) FILTER (origin = 'view') AS view_rows
FROM mentions
WHERE trim(email, ' ') <> ''
GROUP BY 1
HAVING requests > 0
