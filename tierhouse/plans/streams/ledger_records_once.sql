SELECT DISTINCT *, 'gl_transactions' AS _source_id, 'incremental' AS _load_type FROM gl_transactions
