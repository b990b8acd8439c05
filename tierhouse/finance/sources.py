"""Default source definitions for a finance environment."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierhouse.control.sources import ControlTable

# Default data quality rules for the ledger, vendor invoices and vendor master.
LEDGER_RULES = (
    '{"null_cols": ["journal_id", "account_code"], "min_rows": 500,'
    ' "value_ranges": {"amount": {"min": -9999999, "max": 9999999}}}'
)
INVOICE_RULES = '{"null_cols": ["invoice_id", "vendor_id", "amount"], "min_rows": 50}'
VENDOR_RULES = '{"null_cols": ["vendor_id", "vendor_name"], "min_rows": 10}'

# Maps source ID to (file format, watermark column or None for a full load, data quality rules).
STANDARD_SOURCES = {
    "gl_transactions": ("csv", "posting_date", LEDGER_RULES),
    "ap_invoices": ("csv", "invoice_date", INVOICE_RULES),
    "vendor_master": ("parquet", None, VENDOR_RULES),
}


def register_standard_sources(control: ControlTable, landing_zone: str) -> None:
    """Register those not yet in the control table, each with the folder of its name under `landing_zone`."""
    registered = control.read().where(F.col("source_id").isin(list(STANDARD_SOURCES)))
    registered_ids = {
        source_id for (source_id,) in registered.select("source_id").collect()
    }
    for source_id, (file_format, watermark_column, rules) in STANDARD_SOURCES.items():
        if source_id not in registered_ids:
            control.register(
                source_id=source_id,
                source_path=f"{landing_zone.rstrip('/')}/{source_id}",
                file_format=file_format,
                target_table=f"bronze.{source_id}",
                load_type="incremental" if watermark_column else "full",
                watermark_column=watermark_column,
                dq_rules=rules,
            )
