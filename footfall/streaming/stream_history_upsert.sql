SELECT email,
       coalesce(sum(page_view), 0)::BIGINT AS page_view,
       min(created_date) AS created_date,
       max(last_active) AS last_active
FROM (FROM user_pageviews UNION ALL SELECT email, 1, process_date, process_date FROM page_views)
GROUP BY email
