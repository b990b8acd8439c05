SELECT run_id, source_id, layer, status, rows_processed, start_time, end_time, error_message,
       places.cluster_id, places.notebook_path, duration_seconds
FROM runs JOIN (
    SELECT run_id, arg_min(cluster_id, log_id) AS cluster_id, arg_min(notebook_path, log_id) AS notebook_path
    FROM audit_log GROUP BY run_id) places USING (run_id)
