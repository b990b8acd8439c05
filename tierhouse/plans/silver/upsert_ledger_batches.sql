SELECT * EXCLUDE (file_name, landed_at),
       (landed_at >= '2025-10-01')::INT + (landed_at >= '2025-11-01')::INT
           + (landed_at >= '2025-12-01')::INT AS batch_no
FROM gl_transactions
QUALIFY row_number() OVER (
    PARTITION BY journal_id, line_no, if(journal_id IS NULL OR line_no IS NULL, record_id, NULL)
    ORDER BY batch_no DESC, record_id DESC) = 1
