WITH batch AS (
    SELECT email, pages, count(*) AS n, DATE '2020-07-21' AS run_date
    FROM page_views
    GROUP BY email, pages
)
SELECT coalesce(h.email, b.email) AS email,
       coalesce(h.pages, b.pages) AS pages,
       coalesce(h.page_view, 0) + coalesce(b.n, 0) AS page_view,
       coalesce(h.created_date, b.run_date) AS created_date,
       coalesce(b.run_date, h.last_active) AS last_active
FROM user_page_history h
FULL JOIN batch b ON h.email = b.email AND h.pages = b.pages
