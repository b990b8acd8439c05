WITH failures AS (
    SELECT *, trim(regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '#', 'g'), ' ') AS first_line,
           coalesce(nullif(first_line, ''), 'unknown') AS signature,
           count(*) OVER (PARTITION BY layer, signature, source_id) AS of_source
    FROM runs WHERE status = 'failed')
SELECT layer, signature, count(*) AS failed_runs, count(DISTINCT source_id) AS source_count,
       min(end_time) AS first_seen, max(end_time) AS last_seen,
       first(source_id ORDER BY of_source DESC, source_id) AS top_source
FROM failures
GROUP BY layer, signature
