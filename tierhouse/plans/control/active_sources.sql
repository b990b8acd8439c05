SELECT * FROM sources_after_calls WHERE is_active
