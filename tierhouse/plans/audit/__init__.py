"""Jobs that build the audit table from the run log and report on it."""
