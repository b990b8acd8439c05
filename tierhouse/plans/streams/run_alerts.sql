SELECT run_id, source_id, layer, start_time, duration_seconds,
       CASE WHEN status = 'failed' THEN 'failed' WHEN status = 'running' THEN 'unfinished'
            WHEN coalesce(duration_seconds < 0, true) THEN 'bad_times'
            WHEN duration_seconds > 480 THEN 'slow' END AS alert
FROM runs
WHERE alert IS NOT NULL
