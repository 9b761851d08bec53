WITH calendar AS (
    SELECT unnest(generate_series(min(process_date), max(process_date), INTERVAL 1 DAY))::DATE
               AS process_date
    FROM page_views
),
daily AS (
    SELECT process_date, count(batch_id) AS n
    FROM calendar
    LEFT JOIN page_views USING (process_date)
    GROUP BY process_date
)
SELECT d.process_date,
       d.n AS views,
       median(past.n) AS expected_views,
       CASE
           WHEN d.n = 0 THEN 'missing'
           WHEN expected_views IS NULL THEN 'unknown'
           WHEN d.n * 1.5 < expected_views THEN 'low'
           WHEN d.n > expected_views * 1.5 THEN 'high'
           ELSE 'ok'
       END AS verdict
FROM daily d
LEFT JOIN daily past ON d.process_date - past.process_date IN (7, 14, 21, 28) AND past.n > 0
GROUP BY d.process_date, d.n
