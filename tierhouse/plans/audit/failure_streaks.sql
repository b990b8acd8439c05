WITH ordered AS (
    SELECT *, count(*) FILTER (status = 'success') OVER series AS successes, lead(start_time) OVER series AS next_start
    FROM runs WHERE start_time IS NOT NULL AND status IN ('success', 'failed')
    WINDOW series AS (PARTITION BY source_id, layer ORDER BY start_time, run_id))
SELECT first(run_id ORDER BY start_time, run_id) AS first_run_id, source_id, layer, count(*) AS failed_runs,
       min(start_time) AS first_failed_at, max(start_time) AS last_failed_at,
       last(next_start ORDER BY start_time, run_id) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(first_failed_at)) / 1e6 AS outage_seconds
FROM ordered
WHERE status = 'failed'
GROUP BY source_id, layer, successes
