"""Jobs that deduplicate deliveries, analyze late-arriving data and select the latest records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.finance.ledger import LINE_KEY
from tierhouse.functions.times import month_start
from tierhouse.layers.watermarks import (
    DailySchedule,
    compute_lateness_percentiles,
    times_loaded,
)
from tierhouse.operators.dedup import (
    deduplicate_deliveries,
    get_latest_load,
    get_latest_with_counts,
)
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import NEXT_YEAR_START, YEAR, read_feed


@job
def current_vendor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor master snapshot from the latest full load."""
    return get_latest_load(read_feed(spark, data_dir, "vendor_master"), "landed_at")


@job
def ledger_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ledger rows that were written twice or redelivered unchanged, keeping the first delivery."""
    return deduplicate_deliveries(
        read_feed(spark, data_dir, "gl_transactions"),
        "record_id",
        "file_name",
        "landed_at",
    )


@job
def newest_ledger_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each ledger line, with the line's record count and first arrival time."""
    ledger_df = read_feed(spark, data_dir, "gl_transactions").drop("file_name")
    return get_latest_with_counts(ledger_df, LINE_KEY, "record_id", "landed_at").drop(
        "landed_at"
    )


@job
def watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer records that daily loads with a load-time watermark skip, duplicate or have not yet processed."""
    customers_df = read_feed(spark, data_dir, "customer_feed").select(
        "record_id", "customer_id", "changed_at", "landed_at"
    )
    load_counts_df = times_loaded(
        customers_df,
        "landed_at",
        "changed_at",
        DailySchedule(date(YEAR, 1, 1), NEXT_YEAR_START.date()),
    )
    outcome = "CASE WHEN first_seen_at IS NULL THEN 'pending' WHEN times_loaded = 0 THEN 'lost' ELSE 'repeated' END"
    return (
        load_counts_df.where("times_loaded != 1")
        .distinct()
        .withColumn("outcome", F.expr(outcome))
    )


@job
def ledger_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ledger lateness percentiles per entity and month, to size the lookback window of incremental loads."""
    ledger_df = read_feed(spark, data_dir, "gl_transactions").withColumn(
        "month_start", month_start("landed_at")
    )
    return compute_lateness_percentiles(
        ledger_df, "posting_date", "landed_at", ["entity_code", "month_start"]
    )
