SELECT date_trunc('month', landed_at)::DATE AS month_start,
       if(landed_at < '2025-07-15', TIMESTAMP '2025-07-15', TIMESTAMP '2026-01-01') AS loaded_at,
       count(*) AS row_count, count(DISTINCT record_id) AS record_count
FROM expense_claims
GROUP BY ALL
