"""Compaction, clustering and retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.money import total
from tierhouse.functions.times import month_start, quarter_start
from tierhouse.operators.joins import union_all
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import YEAR, read_feed
from tierhouse.plans.replay import create_environment
from tierhouse.session import run_in_parallel
from tierhouse.tables.reports import retention_report, skipping_report
from tierhouse.tables.upkeep import compact_and_vacuum, optimize, vacuum

LEDGER_FILTER_COLUMNS = ("posting_date", "account_code")
CLUSTERED_FILE_COUNT = 32
# A layout needs clustering when an equality filter scans more than this fraction of the table.
POOR_SKIPPING_THRESHOLD = 0.6


@job
def compacted_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ledger's small per-delivery files into a few large ones and return its unchanged rows."""
    table = create_environment(spark).table("bronze.gl_transactions")
    table.publish(
        table.stage(
            read_feed(spark, data_dir, "gl_transactions"), files_by=F.col("file_name")
        ),
        "append",
    )
    optimize(table)
    return table.read()


@job
def clustered_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ledger by date and account, and return each row with the name of its data file."""
    table = create_environment(spark).table("bronze.gl_transactions")
    table.append(read_feed(spark, data_dir, "gl_transactions"))
    optimize(table, LEDGER_FILTER_COLUMNS, min_files=CLUSTERED_FILE_COUNT)
    clustered_df = table.read(data_file=F.col("_metadata.file_name"))
    return clustered_df.select(
        "record_id",
        "journal_id",
        "line_no",
        "account_code",
        "posting_date",
        "amount",
        "data_file",
    )


@job
def ledger_skipping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files and bytes scanned by a date or account filter, before and after clustering the ledger."""
    table = create_environment(spark).table("bronze.gl_transactions")
    staged = table.stage(
        read_feed(spark, data_dir, "gl_transactions"), files_by=month_start("landed_at")
    )
    layout_versions = {
        "appended": table.publish(staged, "append").version,
        "clustered": optimize(
            table, LEDGER_FILTER_COLUMNS, min_files=CLUSTERED_FILE_COUNT
        ).version,
    }

    def measure_skipping(layout: str) -> DataFrame:
        return skipping_report(
            table, LEDGER_FILTER_COLUMNS, layout_versions[layout]
        ).select(F.lit(layout).alias("layout"), "*")

    report = union_all(run_in_parallel(spark, measure_skipping, layout_versions))
    return report.withColumn(
        "needs_clustering", F.col("bytes_read_share") > POOR_SKIPPING_THRESHOLD
    )


@job
def vendor_table_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with each supplier snapshot, vacuum it on 5 December, and report which versions expired."""
    table = (
        create_environment(spark)
        .at(datetime(YEAR, 12, 5))
        .table("bronze.vendor_master")
    )
    for snapshot in table.stage_each(
        read_feed(spark, data_dir, "vendor_master"), F.col("landed_at")
    ):
        table.publish(
            snapshot,
            "replace",
            table.head().emptied(),
            keeps_rows=False,
            at=snapshot.measured["period"],
        )
    vacuum(table)
    return retention_report(table)


@job
def routine_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and vacuum three bronze tables loaded in quarterly batches, and return statistics for each."""
    env = create_environment(spark)

    def load_and_maintain(table_name: str) -> DataFrame:
        table = env.table(f"bronze.{table_name}")
        for batch in table.stage_each(
            read_feed(spark, data_dir, table_name), quarter_start("landed_at")
        ):
            table.publish(batch, "append")
        files_before = table.version().file_count
        compacted = compact_and_vacuum(table)
        return table.read().select(
            F.lit(table_name).alias("table_name"),
            F.lit(compacted.version).cast("bigint").alias("latest_version"),
            F.lit(len(table.readable_versions()))
            .cast("bigint")
            .alias("readable_versions"),
            F.count("*").alias("row_count"),
            total("amount").alias("amount_total"),
            F.lit(files_before).cast("bigint").alias("files_before"),
            F.lit(compacted.file_count).cast("bigint").alias("files_after"),
        )

    return union_all(
        run_in_parallel(
            spark, load_and_maintain, ["gl_transactions", "ap_invoices", "ar_invoices"]
        )
    )
