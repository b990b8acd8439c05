WITH timed AS (
    SELECT *, start_time < '2025-10-01' AS trains
    FROM runs WHERE status = 'success' AND rows_processed IS NOT NULL AND duration_seconds >= 0
), fitted AS (
    SELECT layer, regr_intercept(duration_seconds, rows_processed) AS overhead_seconds,
           regr_slope(duration_seconds, rows_processed) AS seconds_per_row
    FROM timed WHERE trains GROUP BY layer HAVING count(DISTINCT rows_processed) > 1)
SELECT layer, count(*) FILTER (trains) AS training_runs, count(*) FILTER (NOT trains) AS test_runs,
       overhead_seconds, seconds_per_row,
       avg(abs(overhead_seconds + seconds_per_row * rows_processed - duration_seconds)) FILTER (NOT trains)
           AS test_error_seconds
FROM fitted JOIN timed USING (layer)
GROUP BY layer, overhead_seconds, seconds_per_row
