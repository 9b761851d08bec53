WITH stored_users AS (
    SELECT email, coalesce(sum(page_view), 0) AS total FROM user_pageviews GROUP BY email
),
strangers AS (
    SELECT email, count(*) AS n FROM page_views ANTI JOIN stored_users USING (email) GROUP BY email
),
spellings AS (
    SELECT email,
           replace(strip_accents(lower(regexp_replace(email, '[\s\pZ]', '', 'g'))), ',', '.')
               AS spelling
    FROM (SELECT email FROM stored_users UNION SELECT email FROM strangers)
)
SELECT one.email, n AS views, first(other.email ORDER BY total DESC, other.email) AS stored_email
FROM (SELECT * FROM strangers JOIN spellings USING (email)) one
JOIN (SELECT * FROM stored_users JOIN spellings USING (email)) other USING (spelling)
WHERE spelling <> ''
GROUP BY one.email, n
