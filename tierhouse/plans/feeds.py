"""Schemas and helpers for the recorded feeds, each a Parquet table of raw rows and their landing timestamps."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession

from tierhouse.functions.columns import column
from tierhouse.functions.times import moment

_DELIVERY_SCHEMA = "file_name string, landed_at timestamp_ntz"

# Schemas of the feeds delivered by source systems.
DATA_FEEDS = {
    "gl_transactions": f"""
        record_id bigint, journal_id bigint, line_no int, entity_code string, account_code string, cost_center string,
        posting_date date, amount decimal(18,2), invoice_id bigint, description string, {_DELIVERY_SCHEMA}""",
    "gl_accounts": """
        account_code string, account_name string, account_type string, parent_code string, is_postable boolean""",
    "ap_invoices": f"""
        record_id bigint, invoice_id bigint, vendor_id bigint, invoice_number string, entity_code string,
        invoice_date date, due_date date, amount decimal(18,2), tax_rate double, status string, paid_date date,
        {_DELIVERY_SCHEMA}""",
    "vendor_master": f"""
        record_id bigint, vendor_id bigint, vendor_name string, tax_ref string, bank_ref string, country string,
        category string, terms_days int, {_DELIVERY_SCHEMA}""",
    "expense_claims": f"""
        record_id bigint, claim_no string, employee_ref string, claim_date string, amount string, account_code string,
        approved string, note string, {_DELIVERY_SCHEMA}""",
    "customer_feed": """
        record_id bigint, customer_id bigint, changed_at timestamp_ntz, customer_name string, segment string,
        credit_limit decimal(18,2), address struct<street:string,city:string,country:string>, tags array<string>,
        landed_at timestamp_ntz""",
    "ar_invoices": """
        invoice_id bigint, customer_id bigint, entity_code string, invoice_date date, due_date date,
        amount decimal(18,2), channel string, status string, landed_at timestamp_ntz""",
    "ar_receipts": """
        receipt_id bigint, invoice_id bigint, customer_id bigint, received_on date, amount decimal(18,2),
        pay_method string, landed_at timestamp_ntz""",
}

_SOURCE_CONFIG_SCHEMA = """
    source_id string, source_path string, file_format string, delimiter string, header boolean, target_table string,
    load_type string, watermark_column string"""

FEEDS = {
    **DATA_FEEDS,
    "landing_files": "file_path string, landed_at timestamp_ntz, file_text string",
    "file_sources": f"""{_SOURCE_CONFIG_SCHEMA}, last_loaded_at timestamp_ntz, dq_rules string, is_active boolean,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "control_calls": f"""call_id bigint, called_at timestamp_ntz, call_type string, {_SOURCE_CONFIG_SCHEMA}, dq_rules string,
        is_active boolean""",
    "audit_log": """
        log_id bigint, run_id string, source_id string, layer string, status string, rows_processed bigint,
        start_time timestamp_ntz, end_time timestamp_ntz, error_message string, cluster_id string,
        notebook_path string""",
}

# The year covered by the feeds, and the cutoffs that jobs use to split it into batches.
YEAR = 2025
APRIL, JULY, OCTOBER, NOVEMBER, DECEMBER = (
    datetime(YEAR, month, 1) for month in (4, 7, 10, 11, 12)
)
NEXT_YEAR_START = datetime(YEAR + 1, 1, 1)


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or a directory) using the feed's schema."""
    return spark.read.schema(FEEDS[name]).parquet(f"{data_dir}/{name}.parquet")


def split_by_time(
    df: DataFrame, *cutoffs: datetime, by: str | Column = "landed_at"
) -> list[DataFrame]:
    """Split `df` at each cutoff into half-open [start, end) batches, with the first and last left open-ended."""
    batches = []
    for start, end in pairwise([None, *cutoffs, None]):
        batch_df = df.where(column(by) >= moment(start)) if start else df
        batches.append(batch_df.where(column(by) < moment(end)) if end else batch_df)
    return batches
