SELECT email,
       count(*) AS page_view,
       min(process_date) AS created_date,
       max(process_date) AS last_active
FROM page_views
GROUP BY email
