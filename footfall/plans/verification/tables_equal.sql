WITH original AS (FROM user_pageviews),
migrated AS (SELECT * EXCLUDE copied_at FROM user_pageviews_copy),
original_3 AS (SELECT * EXCLUDE last_active FROM original),
migrated_3 AS (SELECT * EXCLUDE last_active FROM migrated),
original_keys AS (SELECT email FROM original),
migrated_keys AS (SELECT email FROM migrated),
checks(check_name, same_schema, left_only, right_only) AS (
    SELECT 'itself', true, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT 'all_columns', false, NULL, NULL
    UNION ALL
    SELECT 'no_stamp', true,
           (SELECT count(*) FROM (FROM original EXCEPT ALL FROM migrated)),
           (SELECT count(*) FROM (FROM migrated EXCEPT ALL FROM original))
    UNION ALL
    SELECT 'no_activity', true,
           (SELECT count(*) FROM (FROM original_3 EXCEPT ALL FROM migrated_3)),
           (SELECT count(*) FROM (FROM migrated_3 EXCEPT ALL FROM original_3))
    UNION ALL
    SELECT 'keys_only', true,
           (SELECT count(*) FROM (FROM original_keys EXCEPT ALL FROM migrated_keys)),
           (SELECT count(*) FROM (FROM migrated_keys EXCEPT ALL FROM original_keys))
)
SELECT *, same_schema AND left_only = 0 AND right_only = 0 AS is_equal FROM checks
