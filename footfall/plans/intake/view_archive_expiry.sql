SELECT email,
       count(*) FILTER (is_expired) AS expired_views,
       min(process_date) FILTER (is_expired) AS first_expired,
       max(process_date) FILTER (is_expired) AS last_expired,
       count(*) FILTER (NOT is_expired) AS kept_views,
       min(process_date) FILTER (NOT is_expired) AS first_kept,
       max(process_date) FILTER (NOT is_expired) AS last_kept
FROM (SELECT *, process_date <= max(process_date) OVER () - 28 AS is_expired FROM page_views)
GROUP BY email
