WITH deliveries AS (
    SELECT batch_id,
           min(arrived_at) AS arrived_at,
           list({'email': v.email, 'pages': v.pages} ORDER BY v.email, v.pages) AS content
    FROM page_views v
    GROUP BY batch_id
),
batch AS (
    SELECT email, count(*) AS n, min(process_date) AS first_date, max(process_date) AS last_date
    FROM page_views
    WHERE batch_id IN (
        SELECT first(batch_id ORDER BY arrived_at, batch_id) FROM deliveries GROUP BY content
    )
    GROUP BY email
)
SELECT coalesce(h.email, b.email) AS email,
       coalesce(h.page_view, 0) + coalesce(b.n, 0) AS page_view,
       least(h.created_date, b.first_date) AS created_date,
       greatest(h.last_active, b.last_date) AS last_active
FROM user_pageviews h
FULL JOIN batch b ON h.email = b.email
