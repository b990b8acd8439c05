SELECT start_time::DATE AS run_date, layer, count(*) AS run_count, count(*) FILTER (status = 'success') AS succeeded,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'running') AS running,
       count(DISTINCT source_id) AS source_count,
       coalesce(sum(rows_processed) FILTER (status = 'success'), 0)::BIGINT AS rows_processed,
       avg(duration_seconds) FILTER (status = 'success' AND duration_seconds >= 0) AS mean_seconds
FROM runs
GROUP BY run_date, layer
