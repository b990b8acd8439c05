"""Upsert jobs covering full-row updates, partial updates and composite keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.finance.ledger import LINE_KEY
from tierhouse.finance.payables import current_vendors
from tierhouse.operators.dedup import get_latest_records
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import (
    DECEMBER,
    JULY,
    NOVEMBER,
    OCTOBER,
    read_feed,
    split_by_time,
)
from tierhouse.plans.replay import create_environment
from tierhouse.tables.writes import last_merge_outcomes, load_by_key, merge_into


@job
def upsert_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first half-year's vendor invoices, upsert the rest, and return each row with its merge outcome."""
    invoices_df = read_feed(spark, data_dir, "ap_invoices")
    initial_df, batch_df = (
        get_latest_records(df, ["invoice_id"], "record_id")
        for df in split_by_time(invoices_df, JULY)
    )
    table = create_environment(spark).table("silver.ap_invoices")
    load_by_key(table, initial_df, ["invoice_id"])
    merge_into(table, batch_df, ["invoice_id"], track=True)
    return last_merge_outcomes(table).drop("tax_rate", "file_name", "landed_at")


@job
def upsert_vendor_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vendors, updating only bank details and terms for existing ones and inserting new ones in full."""
    initial_df, batch_df = map(
        current_vendors,
        split_by_time(read_feed(spark, data_dir, "vendor_master"), JULY),
    )
    table = create_environment(spark).table("silver.vendor_master")
    load_by_key(table, initial_df, ["vendor_id"])
    merge_into(table, batch_df, ["vendor_id"], ["bank_ref", "terms_days"], track=True)
    return last_merge_outcomes(table).drop("record_id", "file_name", "landed_at")


@job
def upsert_ledger_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger's first nine months, upsert three monthly batches, and return each row with its batch number."""
    period_dfs = split_by_time(
        read_feed(spark, data_dir, "gl_transactions"), OCTOBER, NOVEMBER, DECEMBER
    )
    initial_df, *batches = (
        get_latest_records(df, LINE_KEY, "record_id").withColumn(
            "batch_no", F.lit(batch_no)
        )
        for batch_no, df in enumerate(period_dfs)
    )
    table = create_environment(spark).table("silver.gl_transactions")
    load_by_key(table, initial_df, LINE_KEY)
    for batch_df in batches:
        merge_into(table, batch_df, LINE_KEY)
    return table.read().drop("file_name", "landed_at")
