WITH merged AS (
    SELECT coalesce(h.email, b.email) AS address, page_view, created_date, last_active, copies,
           copies IS NOT NULL AND has_views IS NOT NULL AS is_returning
    FROM (SELECT *, count(*) OVER (PARTITION BY email) AS copies FROM user_pageviews) h
    FULL JOIN (SELECT DISTINCT email, true AS has_views FROM page_views) b ON h.email = b.email
),
shaped AS (
    SELECT address,
           unnest([
               CASE WHEN is_returning THEN 'returning' WHEN copies > 0 THEN 'idle' ELSE 'new' END,
               CASE WHEN address IS NULL THEN 'anonymous' END,
               CASE WHEN is_returning AND copies > 1 THEN 'repeated_email' END,
               CASE WHEN copies > 0 AND page_view IS NULL THEN 'count_zeroed' END,
               CASE WHEN is_returning AND created_date IS NULL THEN 'first_date_filled' END,
               CASE WHEN is_returning AND last_active > '2020-07-21' THEN 'last_date_moved_back' END
           ]) AS merge_case
    FROM merged
)
SELECT merge_case, count(shaped.merge_case) AS snapshot_rows, min(address) AS example_email
FROM (
    VALUES ('returning'), ('idle'), ('new'), ('anonymous'), ('repeated_email'), ('count_zeroed'),
           ('first_date_filled'), ('last_date_moved_back')
) cases(merge_case)
LEFT JOIN shaped USING (merge_case)
GROUP BY merge_case
