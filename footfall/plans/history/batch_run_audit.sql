WITH batches AS (
    SELECT batch_id, count(*) AS n, max(process_date) AS process_date FROM page_views GROUP BY 1
),
runs AS (
    SELECT batch_id, run_id, status = 'succeeded' AS succeeded,
           try_cast(regexp_extract(trim(date_arg, ' '), '^(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE)
               AS run_date
    FROM job_runs
)
SELECT batch_id,
       process_date,
       coalesce(n, 0) AS views,
       count(run_id) AS submitted_runs,
       count(*) FILTER (succeeded) AS succeeded_runs,
       CASE
           WHEN n IS NULL THEN 'no_views'
           WHEN submitted_runs = 0 THEN 'never_submitted'
           WHEN succeeded_runs = 0 THEN 'never_merged'
           WHEN succeeded_runs > 1 THEN 'merged_again'
           WHEN bool_or(succeeded AND run_date IS DISTINCT FROM process_date) THEN 'misdated'
           ELSE 'ok'
       END AS verdict
FROM batches
FULL JOIN runs USING (batch_id)
GROUP BY batch_id, process_date, n
