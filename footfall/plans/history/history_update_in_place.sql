WITH batch AS (
    SELECT email, process_date, count(*) AS n
    FROM page_views
    WHERE process_date = (SELECT max(process_date) FROM page_views)
    GROUP BY email, process_date
)
SELECT coalesce(h.email, b.email) AS email,
       coalesce(h.page_view, 0) + coalesce(b.n, 0) AS page_view,
       coalesce(h.created_date, b.process_date) AS created_date,
       coalesce(b.process_date, h.last_active) AS last_active
FROM user_pageviews h
FULL JOIN batch b ON h.email = b.email
