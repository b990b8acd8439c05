"""Data quality: rule sets, validation, quarantine and profiling."""
