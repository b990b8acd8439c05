SELECT run_id, source_id, layer, start_time, rows_processed, list_sort(recent)[4] AS usual_rows,
       CASE WHEN 2 * rows_processed < usual_rows THEN 'drop' WHEN rows_processed > 2 * usual_rows THEN 'spike' END
           AS anomaly
FROM (
    SELECT *, list(rows_processed) OVER (
        PARTITION BY source_id, layer ORDER BY start_time, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS recent
    FROM runs WHERE status = 'success' AND start_time IS NOT NULL AND rows_processed IS NOT NULL)
WHERE len(recent) = 7 AND anomaly IS NOT NULL
