"""Pipeline metadata: the source control table, the run audit table, data quality results and source schemas."""
