SELECT file_name, count(*) AS source_rows, sum(loads)::BIGINT AS bronze_rows_before,
       count(*) FILTER (loads = 0 AND copy_no = 1) AS backfilled,
       coalesce(sum(amount) FILTER (loads = 0 AND copy_no = 1), 0) AS backfilled_amount,
       bronze_rows_before + backfilled AS bronze_rows_after
FROM (
    SELECT *, (landed_at < '2025-07-01')::INT + coalesce(posting_date > '2025-07-01', false)::INT AS loads,
           row_number() OVER (PARTITION BY record_id) AS copy_no
    FROM gl_transactions)
GROUP BY file_name
