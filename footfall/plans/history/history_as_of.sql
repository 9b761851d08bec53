SELECT email, coalesce(sum(page_view), 0)::BIGINT AS page_view
FROM (
    SELECT email, page_view FROM user_pageviews
    UNION ALL
    SELECT email, 1 FROM page_views
    WHERE process_date <= (SELECT max(process_date) - 7 FROM page_views)
)
WHERE email IS NOT NULL
GROUP BY email
