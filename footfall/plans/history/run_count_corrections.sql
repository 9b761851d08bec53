WITH weights AS (
    SELECT batch_id, count(*) AS times_run FROM job_runs WHERE status = 'succeeded' GROUP BY 1
),
users AS (
    SELECT email, count(*) AS true_views, coalesce(sum(times_run), 0)::BIGINT AS counted_views
    FROM page_views
    LEFT JOIN weights USING (batch_id)
    GROUP BY email
)
SELECT *, true_views - counted_views AS correction FROM users WHERE true_views <> counted_views
