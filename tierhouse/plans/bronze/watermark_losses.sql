WITH schedule AS (
    -- 06:00 in New York is 10:00 UTC during daylight saving time, and 11:00 UTC otherwise.
    SELECT day + to_hours(if(day >= '2025-03-09' AND day < '2025-11-02', 10, 11)) AS run_at,
           lag(run_at) OVER (ORDER BY day) AS previous
    FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(day))
SELECT record_id, customer_id, changed_at, landed_at, min(run_at) AS first_seen_at,
       count(run_at) FILTER (previous IS NULL OR changed_at > previous)::INT AS times_loaded,
       CASE WHEN first_seen_at IS NULL THEN 'pending' WHEN times_loaded = 0 THEN 'lost' ELSE 'repeated' END AS outcome
FROM (SELECT DISTINCT record_id, customer_id, changed_at, landed_at FROM customer_feed)
LEFT JOIN schedule ON landed_at <= run_at
GROUP BY record_id, customer_id, changed_at, landed_at
HAVING times_loaded != 1
