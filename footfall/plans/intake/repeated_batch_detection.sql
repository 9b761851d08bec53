WITH batches AS (
    SELECT batch_id,
           count(*) AS views,
           min(arrived_at) AS arrived_at,
           list({'email': v.email, 'pages': v.pages} ORDER BY v.email, v.pages) AS content
    FROM page_views v
    GROUP BY batch_id
)
SELECT batch_id, views,
       first_value(batch_id) OVER (PARTITION BY content ORDER BY arrived_at, batch_id)
           AS original_id,
       original_id <> batch_id AS is_repeat
FROM batches
