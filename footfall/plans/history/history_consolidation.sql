WITH distinct_rows AS (SELECT *, count(*) AS copies FROM user_pageviews GROUP BY ALL)
SELECT nullif(lower(trim(email, ' ')), '') AS email,
       coalesce(sum(page_view), 0)::BIGINT AS page_view,
       min(created_date) AS created_date,
       max(last_active) AS last_active,
       sum(copies)::BIGINT AS source_rows
FROM distinct_rows
GROUP BY 1
