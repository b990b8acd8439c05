WITH span AS (
    SELECT min(landed_at)::DATE AS first_day, max(landed_at) AS newest FROM ap_invoices
), calendar AS (
    SELECT unnest(generate_series(first_day, newest::DATE, INTERVAL 1 DAY))::DATE AS landed_on, entity_code, newest
    FROM span, (SELECT DISTINCT entity_code FROM ap_invoices))
SELECT landed_on, c.entity_code, count(landed_at) AS row_count, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, landed_on + INTERVAL 30 HOUR <= newest AS is_final
FROM calendar c
LEFT JOIN ap_invoices i ON landed_at::DATE = landed_on AND i.entity_code IS NOT DISTINCT FROM c.entity_code
GROUP BY ALL
