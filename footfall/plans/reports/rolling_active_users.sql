WITH calendar AS (
    SELECT unnest(generate_series(min(process_date), max(process_date), INTERVAL 1 DAY))::DATE
               AS process_date
    FROM page_views
),
visits AS (SELECT DISTINCT email, process_date AS visited FROM page_views)
SELECT process_date,
       count(DISTINCT email) FILTER (visited = process_date) AS users_1d,
       count(DISTINCT email) FILTER (visited > process_date - 7) AS users_7d,
       count(DISTINCT email) AS users_28d
FROM calendar
LEFT JOIN visits ON visited BETWEEN process_date - 27 AND process_date
GROUP BY process_date
