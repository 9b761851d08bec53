SELECT process_date,
       count(*) FILTER (delay = 0) AS on_time_views,
       count(*) FILTER (delay > 0) AS late_views,
       count(DISTINCT batch_id) FILTER (delay > 0) AS late_batches,
       max(delay)::INTEGER AS max_days_late
FROM (SELECT *, greatest(arrived_at::DATE - process_date - 1, 0) AS delay FROM page_views)
GROUP BY process_date
