SELECT source_id,
       CASE WHEN source_id > first_failure THEN 'not_run' WHEN succeeds THEN 'success' ELSE 'failed' END AS status,
       CASE WHEN status = 'success' THEN row_count END AS row_count
FROM (SELECT *, min(source_id) FILTER (NOT succeeds) OVER () AS first_failure FROM source_loads)
