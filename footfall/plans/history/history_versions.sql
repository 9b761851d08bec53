WITH openings AS (
    SELECT email, coalesce(sum(page_view), 0) AS stored_total
    FROM user_pageviews
    WHERE email IS NOT NULL
    GROUP BY email
),
visits AS (
    SELECT email, process_date, count(*) AS n
    FROM page_views
    WHERE email IS NOT NULL
    GROUP BY email, process_date
)
SELECT email,
       process_date AS valid_from,
       lead(process_date) OVER by_day AS valid_to,
       (coalesce(stored_total, 0) + sum(n) OVER by_day)::BIGINT AS page_view
FROM visits
LEFT JOIN openings USING (email)
WINDOW by_day AS (PARTITION BY email ORDER BY process_date)
UNION ALL
SELECT email, NULL, min(process_date), stored_total::BIGINT
FROM openings
LEFT JOIN visits USING (email)
GROUP BY email, stored_total
