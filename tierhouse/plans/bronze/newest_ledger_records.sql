SELECT * EXCLUDE (file_name, landed_at), count(DISTINCT record_id) OVER line AS record_count,
       min(landed_at) OVER line AS first_landed_at
FROM gl_transactions
WINDOW line AS (PARTITION BY journal_id, line_no, if(journal_id IS NULL OR line_no IS NULL, record_id, NULL))
QUALIFY row_number() OVER (line ORDER BY record_id DESC) = 1
