-- Definitions that several of the jobs' SQL files use. Each file is run as a subquery after them.
WITH current_lines AS (
    SELECT * REPLACE (upper(nullif(trim(account_code, ' '), '')) AS account_code)
    FROM gl_transactions
    WHERE journal_id IS NOT NULL AND line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY journal_id, line_no ORDER BY record_id DESC) = 1
), current_invoices AS (
    SELECT * FROM ap_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY record_id DESC) = 1
), current_vendors AS (
    SELECT * FROM vendor_master WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY record_id DESC) = 1
), vendor_snapshots AS (
    SELECT * FROM vendor_master WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id, landed_at ORDER BY record_id DESC) = 1
), customer_changes AS (
    SELECT * FROM customer_feed WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY record_id DESC) = 1
), customer_invoices AS (
    SELECT DISTINCT * FROM ar_invoices
), runs AS (
    SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds
    FROM (
        SELECT * REPLACE (min(start_time) OVER (PARTITION BY run_id) AS start_time)
        FROM audit_log
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY log_id DESC) = 1)
), sources AS (
    SELECT * FROM file_sources
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY created_at DESC NULLS LAST) = 1
), last_registrations AS (
    SELECT * FROM (
        SELECT *, NULL::BIGINT AS call_id FROM sources
        UNION ALL
        SELECT source_id, source_path, file_format, delimiter, coalesce(header, true), target_table, load_type,
               watermark_column, NULL, dq_rules, coalesce(is_active, true), called_at, called_at, call_id
        FROM control_calls
        WHERE call_type = 'register'
          AND source_id || source_path || file_format || target_table || load_type IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY call_id DESC NULLS LAST) = 1
), sources_after_calls AS (
    SELECT r.* EXCLUDE (call_id) REPLACE (
        coalesce(marked_at, last_loaded_at) AS last_loaded_at,
        CASE WHEN deactivated THEN false ELSE r.is_active END AS is_active,
        coalesce(changed_at, updated_at) AS updated_at)
    FROM last_registrations r, LATERAL (
        SELECT arg_max(called_at, c.call_id) FILTER (call_type = 'update_watermark') AS marked_at,
               bool_or(call_type = 'deactivate') AS deactivated,
               arg_max(called_at, c.call_id) AS changed_at
        FROM control_calls c
        WHERE c.source_id = r.source_id AND call_type IN ('deactivate', 'update_watermark')
          AND coalesce(c.call_id > r.call_id, true))
), file_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1 AS is_first,
           CASE WHEN json_valid(raw_line) AND ltrim(raw_line) LIKE '{%' THEN raw_line::JSON END AS object
    FROM (
        SELECT file_path, landed_at, unnest(lines) AS raw_line, generate_subscripts(lines, 1)::INT AS line_no
        FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM landing_files))
    WHERE raw_line != ''
), separators AS (
    SELECT unnest([',', ';', '|']) AS separator UNION SELECT delimiter FROM file_sources WHERE delimiter != ''
), file_fields AS (
    SELECT *, first(fields) OVER (PARTITION BY file_path, separator ORDER BY line_no) AS names
    FROM (
        SELECT *, [CASE WHEN f LIKE '"%' THEN replace(regexp_replace(f, '^"|"$', '', 'g'), '\"', '"') ELSE f END
                   FOR f IN regexp_extract_all(
                       separator || raw_line,
                       replace('[;]((?:"(?:[^"\\]|\\.)*"?)?[^;]*)', ';', separator), 1)] AS fields
        FROM file_lines, separators)
), csv_lines AS (
    SELECT source_id, is_active, coalesce(header, true) AS has_header, f.*
    FROM sources JOIN file_fields f
      ON starts_with(file_path, source_path) AND separator = coalesce(nullif(delimiter, ''), ',')
    WHERE file_format = 'csv'
), feed_rows AS (
    SELECT 'gl_transactions' AS feed, to_json(t) AS object FROM gl_transactions t
    UNION ALL SELECT 'gl_accounts', to_json(t) FROM gl_accounts t
    UNION ALL SELECT 'ap_invoices', to_json(t) FROM ap_invoices t
    UNION ALL SELECT 'vendor_master', to_json(t) FROM vendor_master t
    UNION ALL SELECT 'expense_claims', to_json(t) FROM expense_claims t
    UNION ALL SELECT 'customer_feed', to_json(t) FROM customer_feed t
    UNION ALL SELECT 'ar_invoices', to_json(t) FROM ar_invoices t
    UNION ALL SELECT 'ar_receipts', to_json(t) FROM ar_receipts t
), source_records AS (
    SELECT source_id, true AS is_record, object ->> watermark_column AS mark,
           list_contains(json_keys(object), watermark_column) AS has_mark
    FROM sources JOIN feed_rows ON feed = source_id
    UNION ALL
    SELECT source_id, NOT (has_header AND is_first), fields[list_position(names, watermark_column)],
           has_header AND list_contains(names, watermark_column)
    FROM sources JOIN csv_lines USING (source_id)
    WHERE source_id NOT IN (SELECT feed FROM feed_rows)
    UNION ALL
    SELECT source_id, true, object ->> watermark_column, list_contains(json_keys(object), watermark_column)
    FROM sources JOIN file_lines ON starts_with(file_path, source_path)
    WHERE file_format = 'json' AND source_id NOT IN (SELECT feed FROM feed_rows)
    UNION ALL
    SELECT source_id, false, NULL, false FROM sources JOIN landing_files ON starts_with(file_path, source_path)
), source_loads AS (
    SELECT source_id,
           count(is_record) > 0 AND file_format IN ('csv', 'json', 'parquet', 'delta')
               AND (NOT filtered OR count(*) FILTER (has_mark) > 0) AS succeeds,
           count(*) FILTER (is_record AND (NOT filtered OR try_cast(mark AS TIMESTAMP) > last_loaded_at)) AS row_count
    FROM (
        SELECT *, load_type = 'incremental' AND watermark_column IS NOT NULL AND last_loaded_at IS NOT NULL AS filtered
        FROM sources WHERE is_active)
    LEFT JOIN source_records USING (source_id)
    GROUP BY source_id, file_format, filtered
)
