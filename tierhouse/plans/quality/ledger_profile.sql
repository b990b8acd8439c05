WITH counts AS (
    SELECT column_name, value, count(*) AS n,
           if(column_name IN ('journal_id', 'line_no', 'amount', 'invoice_id'), try_cast(value AS DECIMAL(38, 2)), 0)
               AS number
    FROM (SELECT COLUMNS(* EXCLUDE (record_id, file_name, landed_at))::VARCHAR FROM gl_transactions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value)
SELECT column_name, sum(n)::BIGINT AS row_count, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       first(value ORDER BY number, value) FILTER (value IS NOT NULL) AS min_value,
       last(value ORDER BY number, value) FILTER (value IS NOT NULL) AS max_value,
       first(value ORDER BY n DESC, number, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY column_name
