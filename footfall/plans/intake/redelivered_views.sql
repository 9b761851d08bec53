WITH turns AS (
    SELECT batch_id, row_number() OVER (ORDER BY min(arrived_at), batch_id) AS turn
    FROM page_views
    GROUP BY batch_id
),
-- Numbering equal views within a batch makes them distinct, so each has a first delivery.
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id, process_date, email, v.pages) AS copy_no
    FROM page_views v
    JOIN turns USING (batch_id)
),
judged AS (
    SELECT batch_id,
           turn > min(turn) OVER (PARTITION BY process_date, email, n.pages, copy_no) AS is_old
    FROM numbered n
)
SELECT batch_id,
       count(*) AS views,
       count(*) FILTER (is_old) AS redelivered,
       count(*) FILTER (is_old) / count(*) >= 0.9 AS is_suspect
FROM judged
GROUP BY batch_id
