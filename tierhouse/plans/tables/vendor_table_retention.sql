SELECT row_number() OVER (ORDER BY landed_at) - 1 AS version, landed_at AS committed_at,
       lead(landed_at) OVER (ORDER BY landed_at) AS superseded_at, count(*) AS row_count,
       coalesce(superseded_at < TIMESTAMP '2025-12-05' - INTERVAL 168 HOUR, false) AS expired
FROM vendor_master
GROUP BY landed_at
