SELECT process_date, batch_id,
       count(*) AS views,
       count(DISTINCT email) AS users,
       max(arrived_at) AS last_arrival,
       greatest(max(arrived_at)::DATE - process_date - 1, 0)::INTEGER AS days_late
FROM page_views
GROUP BY process_date, batch_id
