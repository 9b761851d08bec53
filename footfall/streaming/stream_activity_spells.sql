WITH visits AS (
    SELECT email, process_date, count(*) AS n,
           process_date - lag(process_date) OVER (PARTITION BY email ORDER BY process_date) AS gap
    FROM page_views
    WHERE email IS NOT NULL
    GROUP BY email, process_date
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY email ORDER BY process_date) AS spell
    FROM visits
)
SELECT email,
       min(process_date) AS first_date,
       max(process_date) AS last_date,
       sum(n)::BIGINT AS views,
       (SELECT max(process_date) FROM page_views) - max(process_date) > 7 AS lapsed
FROM numbered
GROUP BY email, spell
