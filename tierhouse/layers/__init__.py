"""Audited pipelines for each medallion layer: bronze (raw), silver (cleansed and current) and gold (reports)."""
