SELECT v.pages,
       count(*) AS views,
       count(DISTINCT email) AS users,
       min(process_date) AS first_date,
       max(process_date) AS last_date,
       count(*) / (SELECT count(*) FROM page_views) AS view_share
FROM page_views v
GROUP BY v.pages
