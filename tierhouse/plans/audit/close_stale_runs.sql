SELECT run_id, source_id, layer, 'failed' AS status, start_time, TIMESTAMP '2026-01-01' AS end_time,
       'abandoned' AS error_message,
       (SELECT first(s.run_id ORDER BY s.start_time, s.run_id) FROM runs s
        WHERE s.status = 'success' AND s.source_id = r.source_id AND s.layer = r.layer
          AND s.start_time > r.start_time) AS recovered_by
FROM runs r
WHERE r.status = 'running' AND start_time < '2025-12-31'
