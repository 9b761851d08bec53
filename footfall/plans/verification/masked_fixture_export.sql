WITH batch AS (
    SELECT email, count(*) AS n, DATE '2020-07-21' AS run_date FROM page_views GROUP BY email
),
exported AS (
    SELECT 'views' AS folder, email, nullif(v.pages, '') AS pages FROM page_views v
    UNION ALL BY NAME
    SELECT 'history' AS folder, * FROM user_pageviews
    UNION ALL BY NAME
    SELECT 'expected' AS folder,
           coalesce(h.email, b.email) AS email,
           coalesce(h.page_view, 0) + coalesce(b.n, 0) AS page_view,
           coalesce(h.created_date, b.run_date) AS created_date,
           coalesce(b.run_date, h.last_active) AS last_active
    FROM user_pageviews h
    FULL JOIN batch b ON h.email = b.email
)
SELECT * REPLACE (sha256('fixture-1' || email) AS email), count(*) AS copies
FROM exported
GROUP BY ALL
