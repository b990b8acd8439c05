"""Versioned Parquet tables, and the Spark jobs that merge into and maintain them."""
