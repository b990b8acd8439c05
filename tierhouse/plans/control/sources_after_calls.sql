SELECT * FROM sources_after_calls
