WITH history AS (
    SELECT email, count(*) AS copies, coalesce(sum(page_view), 0) AS stored_total
    FROM user_pageviews
    GROUP BY email
),
batch AS (SELECT email, count(*) AS n FROM page_views GROUP BY email),
users AS (
    SELECT CASE WHEN n IS NULL THEN 'idle' WHEN copies IS NULL THEN 'new' ELSE 'returning' END
               AS status,
           copies, stored_total, n,
           coalesce(copies, 1) AS rows_after,
           coalesce(stored_total, 0) + coalesce(n, 0) * coalesce(copies, 1) AS views_after
    FROM history h
    FULL JOIN batch b ON h.email = b.email
),
balances AS (
    SELECT status,
           coalesce(sum(copies), 0)::BIGINT AS history_rows,
           coalesce(sum(stored_total), 0)::BIGINT AS stored_views,
           coalesce(sum(n), 0)::BIGINT AS batch_views,
           coalesce(sum(rows_after), 0)::BIGINT AS snapshot_rows,
           coalesce(sum(views_after), 0)::BIGINT AS snapshot_views
    FROM (VALUES ('returning'), ('idle'), ('new')) statuses(status)
    LEFT JOIN users USING (status)
    GROUP BY status
)
SELECT *, snapshot_views - stored_views - batch_views AS overcounted FROM balances
