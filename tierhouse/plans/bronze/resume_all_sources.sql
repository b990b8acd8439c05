SELECT source_id, if(succeeds, 'success', 'failed') AS status, if(succeeds, row_count, 0) AS row_count,
       succeeds::BIGINT AS successful_runs
FROM source_loads
