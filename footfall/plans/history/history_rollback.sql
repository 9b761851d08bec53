WITH runs AS (
    SELECT batch_id,
           row_number() OVER (ORDER BY submitted_at, run_id) AS turn,
           row_number() OVER (PARTITION BY batch_id ORDER BY submitted_at, run_id) AS nth
    FROM job_runs
    WHERE status = 'succeeded'
),
good_runs AS (FROM runs QUALIFY max(nth) OVER (ORDER BY turn) = 1),
run_views AS (
    SELECT email, turn, max(process_date) OVER (PARTITION BY turn) AS run_date
    FROM page_views
    JOIN runs USING (batch_id)
),
stages(stage) AS (VALUES ('faulty'), ('restored'), ('repaired')),
merged_views AS (
    FROM stages, run_views WHERE stage = 'faulty' OR turn IN (SELECT turn FROM good_runs)
    UNION ALL
    SELECT 'repaired', email, (SELECT count(*) + 1 FROM runs), process_date
    FROM page_views
    ANTI JOIN good_runs USING (batch_id)
),
users AS (
    SELECT stage,
           email,
           count(*) AS n,
           first(run_date ORDER BY turn, run_date) AS first_date,
           last(run_date ORDER BY turn, run_date) AS last_date
    FROM merged_views
    GROUP BY stage, email, CASE WHEN email IS NULL THEN (turn, run_date) END
)
SELECT stage,
       email,
       coalesce(page_view, 0) + coalesce(n, 0) AS page_view,
       coalesce(created_date, first_date) AS created_date,
       coalesce(last_date, last_active) AS last_active
FROM (FROM stages, user_pageviews)
FULL JOIN users USING (stage, email)
