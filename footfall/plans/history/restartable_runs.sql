WITH requests AS (
    SELECT batch_id,
           row_number() OVER (ORDER BY submitted_at, run_id) AS turn,
           try_cast(date_arg AS DATE) AS run_date
    FROM job_runs
    WHERE regexp_full_match(date_arg, '\d{4}-\d\d-\d\d')
),
runs AS (
    SELECT *
    FROM requests
    WHERE run_date IS NOT NULL
    QUALIFY turn = min(turn) OVER (PARTITION BY batch_id)
),
counts AS (
    SELECT email, turn, run_date, count(*) AS n
    FROM page_views
    JOIN runs USING (batch_id)
    GROUP BY email, turn, run_date
),
users AS (
    SELECT email,
           sum(n)::BIGINT AS n,
           first(run_date ORDER BY turn) FILTER (run_date IS NOT NULL) AS first_date,
           last(run_date ORDER BY turn) AS last_date
    FROM counts
    WHERE email IS NOT NULL
    GROUP BY email
)
SELECT coalesce(h.email, u.email) AS email,
       coalesce(h.page_view, 0) + coalesce(u.n, 0) AS page_view,
       coalesce(h.created_date, u.first_date) AS created_date,
       CASE WHEN u.n > 0 THEN u.last_date ELSE h.last_active END AS last_active
FROM user_pageviews h
FULL JOIN users u ON h.email = u.email
UNION ALL
SELECT email, n, run_date, run_date FROM counts WHERE email IS NULL
