WITH users AS (
    SELECT coalesce(sum(page_view), 0)::BIGINT AS total, max(last_active) AS last_active
    FROM user_pageviews
    WHERE email IS NOT NULL
    GROUP BY email
)
SELECT date_trunc('month', last_active)::DATE AS active_month,
       CASE WHEN total < 1 THEN 0 ELSE ('1' || repeat('0', len(total::TEXT) - 1))::BIGINT END
           AS views_from,
       count(*) AS users,
       sum(total)::BIGINT AS views
FROM users
GROUP BY active_month, views_from
