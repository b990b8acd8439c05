SELECT source_id,
       max(end_time) FILTER (status = 'success' AND layer = 'bronze') AS bronze_at,
       max(end_time) FILTER (status = 'success' AND layer = 'silver') AS silver_at,
       max(end_time) FILTER (status = 'success' AND layer = 'gold') AS gold_at,
       coalesce(bronze_at < '2025-12-31', true) AS overdue,
       CASE WHEN bronze_at IS NULL THEN 'bronze' WHEN coalesce(silver_at < bronze_at, true) THEN 'silver'
            WHEN coalesce(gold_at < silver_at, true) THEN 'gold' END AS lagging_layer
FROM runs
GROUP BY source_id
