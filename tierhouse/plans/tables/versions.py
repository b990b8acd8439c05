"""History, time travel, restore and clone."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.finance.ledger import LINE_KEY
from tierhouse.finance.payables import current_invoices, current_vendors
from tierhouse.functions.money import total
from tierhouse.functions.text import tidy_code
from tierhouse.functions.times import moment, month_start, quarter_start
from tierhouse.operators.joins import union_all
from tierhouse.operators.merge import merge_rows
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import (
    APRIL,
    DECEMBER,
    JULY,
    NEXT_YEAR_START,
    NOVEMBER,
    OCTOBER,
    YEAR,
    read_feed,
    split_by_time,
)
from tierhouse.plans.replay import split_by_period, create_environment
from tierhouse.tables.reports import diff_versions
from tierhouse.tables.upkeep import clone, optimize, restore
from tierhouse.tables.writes import load_by_key, merge_into, upsert_latest


@job
def invoice_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append supplier invoices in monthly batches, compact the table, and list its ten latest versions."""
    env = create_environment(spark)
    table = env.table("bronze.ap_invoices")
    records = read_feed(spark, data_dir, "ap_invoices")
    for batch in table.stage_each(
        records, month_start("landed_at"), last_landed=F.max("landed_at")
    ):
        table.publish(batch, "append", at=batch.measured["last_landed"])
    optimize(
        env.at(table.version().committed_at + timedelta(hours=1)).table(
            "bronze.ap_invoices"
        )
    )
    return table.history().drop("details")


@job
def account_totals_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ledger in quarterly batches, then compute account totals as of each table version."""
    table = create_environment(spark).table("silver.gl_transactions")
    for batch in split_by_period(
        read_feed(spark, data_dir, "gl_transactions"), quarter_start("landed_at")
    ):
        upsert_latest(table, batch, LINE_KEY, "record_id")
    snapshots = union_all(
        table.read(version).withColumn("version", F.lit(version).cast("bigint"))
        for version in table.readable_versions()
    )
    return snapshots.groupBy(
        "version", tidy_code("account_code").alias("account_code")
    ).agg(F.count("*").alias("line_count"), total("amount").alias("net"))


@job
def receipt_totals_as_of_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append receipts at each month end, then use time travel to compute totals as of each quarter close."""
    table = create_environment(spark).at(datetime.min).table("bronze.ar_receipts")
    receipts = read_feed(spark, data_dir, "ar_receipts")
    table.create(receipts.schema)
    for batch in table.stage_each(
        receipts, F.add_months(month_start("landed_at"), 1).cast("timestamp_ntz")
    ):
        table.publish(batch, "append", at=batch.measured["period"])
    quarter_ends = (APRIL, JULY, OCTOBER, NEXT_YEAR_START)
    snapshots = union_all(
        table.read(timestamp=as_of).withColumn("as_of", moment(as_of))
        for as_of in quarter_ends
    )
    return snapshots.groupBy("as_of", "pay_method").agg(
        F.count("*").alias("receipt_count"), total("amount").alias("received")
    )


@job
def vendor_rows_changed_by_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last quarter's supplier snapshots and return the row removals and additions a rollback would undo."""
    table = create_environment(spark).table("silver.vendor_master")
    initial_df, updates_df = (
        current_vendors(records).drop("record_id", "file_name", "landed_at")
        for records in split_by_time(
            read_feed(spark, data_dir, "vendor_master"), OCTOBER
        )
    )
    initial_commit = load_by_key(table, initial_df, ["vendor_id"])
    return diff_versions(
        table,
        initial_commit.version,
        merge_into(table, updates_df, ["vendor_id"]).version,
    )


@job
def vendors_restored_to_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three supplier batches, then restore the first version to roll back the later updates and inserts."""
    table = create_environment(spark).table("silver.vendor_master")
    records = read_feed(spark, data_dir, "vendor_master")
    for batch in split_by_time(records, APRIL, OCTOBER):
        upsert_latest(table, batch, ["vendor_id"], "record_id")
    version = F.lit(restore(table, version=0).version).cast("bigint")
    return table.read().select(
        *records.drop("file_name", "landed_at").columns, version.alias("table_version")
    )


@job
def receipts_restored_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three quarterly batches of receipts, restore the table to mid-August, and resume loading."""
    env = create_environment(spark)
    table_name = "bronze.ar_receipts"

    def append_batch(df: DataFrame, commit_time: datetime) -> None:
        table = env.at(commit_time).table(table_name)
        table.append(
            df.withColumn("added_in", F.lit(table.head().version + 1).cast("bigint"))
        )

    *quarterly_batches, final_batch = split_by_time(
        read_feed(spark, data_dir, "ar_receipts"), APRIL, JULY, OCTOBER
    )
    for batch, committed_at in zip(quarterly_batches, (APRIL, JULY, OCTOBER)):
        append_batch(batch, committed_at)
    restore(
        env.at(NEXT_YEAR_START).table(table_name), timestamp=datetime(YEAR, 8, 15, 6)
    )
    append_batch(final_batch, NEXT_YEAR_START)
    return env.table(table_name).read().drop("landed_at")


@job
def deep_cloned_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep clone the ledger from prod to dev, append a different month to each, and summarize both by source file."""
    prod = create_environment(spark)
    tables = {
        env.name: env.table("bronze.gl_transactions")
        for env in (prod, replace(prod, name="dev"))
    }
    initial_df, november_df, remaining_df = split_by_time(
        read_feed(spark, data_dir, "gl_transactions"), NOVEMBER, DECEMBER
    )
    tables["prod"].append(initial_df)
    clone(tables["prod"], tables["dev"])
    tables["prod"].append(november_df)
    tables["dev"].append(remaining_df)
    combined_df = union_all(
        table.read().withColumn("environment", F.lit(name))
        for name, table in tables.items()
    )
    return combined_df.groupBy("environment", "file_name").agg(
        F.count("*").alias("row_count"), total("amount").alias("amount_total")
    )


@job
def merge_tried_without_copying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run December's invoice merge on a zero-copy view of prod, and return totals by status before and after."""
    table = create_environment(spark).table("silver.ap_invoices")
    initial_df, updates_df = map(
        current_invoices,
        split_by_time(read_feed(spark, data_dir, "ap_invoices"), DECEMBER),
    )
    table.append(initial_df)
    snapshots = {
        "prod": table.read(),
        "dev": merge_rows(table.read(), updates_df, ["invoice_id"]),
    }
    combined_df = union_all(
        df.withColumn("environment", F.lit(name)) for name, df in snapshots.items()
    )
    return combined_df.groupBy("environment", "status").agg(
        F.count("*").alias("invoice_count"), total("amount").alias("amount_total")
    )
