SELECT file_name, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
       coalesce(sum(amount), 0) AS amount_total
FROM gl_transactions
GROUP BY file_name
