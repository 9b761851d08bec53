SELECT process_date, v.pages,
       count(*) AS views,
       count(*) FILTER (email IS NULL) AS anonymous_views,
       max(arrived_at) AS last_arrival
FROM page_views v
GROUP BY process_date, v.pages
