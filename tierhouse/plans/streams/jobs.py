"""Streaming jobs. Each feed arrives as three file batches; the stream restarts from its checkpoint for each one."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.control.sources import get_latest_registrations
from tierhouse.environment import Environment
from tierhouse.finance.ledger import LINE_KEY, with_account_type
from tierhouse.finance.sources import LEDGER_RULES
from tierhouse.functions.text import tidy_code
from tierhouse.functions.times import moment
from tierhouse.layers.gold import IncrementalTotals
from tierhouse.operators.history import DimensionSpec
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import NEXT_YEAR_START, YEAR, read_feed, split_by_time
from tierhouse.plans.replay import (
    create_typed_reader,
    deliver_to_reader,
    landing_folder,
    create_environment,
    register_feed,
)
from tierhouse.quality.rules import resolve_checks
from tierhouse.scratch import save
from tierhouse.sources.delivery import deliver
from tierhouse.sources.files import as_pattern
from tierhouse.streaming import followers
from tierhouse.streaming.intake import TableSink, FileStream
from tierhouse.streaming.volumes import daily_arrivals, daily_counts_sink
from tierhouse.streaming.watcher import raw_records, ingest_new_files

_BATCH_ENDS = (datetime(YEAR, 5, 1), datetime(YEAR, 9, 1))


@job
def watched_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new files from active CSV and JSON sources into bronze exactly once, with one row per record line."""
    env = create_environment(spark)
    sources = save(
        get_latest_registrations(read_feed(spark, data_dir, "file_sources")).where(
            "is_active"
        )
    ).rows
    batches = split_by_time(read_feed(spark, data_dir, "landing_files"), *_BATCH_ENDS)
    bronze_sink = followers.append_sink(env.table("bronze.landing_records"))
    stream = _replay_stream(
        env,
        "landing_files",
        batches,
        [bronze_sink],
        lambda files: raw_records(files, sources, env.clock()),
    )
    stream.run([bronze_sink])  # There are no new files, so this rerun appends nothing.
    return bronze_sink.table.read().drop("_ingested_at")


@job
def ledger_records_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ledger files into bronze, deduplicating on record_id."""
    env = create_environment(spark).set_up()
    records = read_feed(spark, data_dir, "gl_transactions")
    source = register_feed(env, "gl_transactions", "parquet", load_type="incremental")
    for batch in split_by_time(records, *_BATCH_ENDS):
        deliver(batch, source)
        ingest_new_files(env, source, create_typed_reader(spark), id_column="record_id")
    return (
        env.table(source.target_table)
        .read()
        .select(*records.columns, "_source_id", "_load_type")
    )


@job
def watched_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new supplier invoice CSV files. Unlike a date watermark, file tracking loads every row exactly once."""
    env = create_environment(spark).set_up()
    records = read_feed(spark, data_dir, "ap_invoices")
    source = register_feed(env, "ap_invoices", "csv", load_type="incremental")
    reader = create_typed_reader(spark)
    for batch in split_by_time(records, *_BATCH_ENDS):
        deliver_to_reader(reader, batch, source)
        ingest_new_files(env, source, reader)
    bronze_df = env.table(source.target_table).read()
    return bronze_df.select(
        "record_id",
        "invoice_id",
        "vendor_id",
        "invoice_date",
        "amount",
        "landed_at",
        "_source_id",
    )


@job
def current_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each supplier invoice into a silver table."""
    env = create_environment(spark)
    records = read_feed(spark, data_dir, "ap_invoices")
    table = env.table("silver.ap_invoices")
    sink = followers.upsert_sink(table, ["invoice_id"], "record_id")
    _replay_stream(env, "ap_invoices", split_by_time(records, *_BATCH_ENDS), [sink])
    return table.read().select(
        *records.drop("tax_rate", "file_name", "landed_at").columns
    )


@job
def credit_limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history of customer credit limits, handling late and out-of-order changes."""
    env = create_environment(spark)
    spec = DimensionSpec(["customer_id"], "changed_at", ["credit_limit"])
    history_table = env.table("silver.credit_limit_history")
    sinks = followers.scd2_sinks(
        env.table("silver.credit_limit_changes"), history_table, spec
    )
    _replay_stream(
        env,
        "customer_feed",
        split_by_time(read_feed(spark, data_dir, "customer_feed"), *_BATCH_ENDS),
        sinks,
    )
    return history_table.read().select(
        "customer_id", "valid_from", "credit_limit", "valid_to", "is_current"
    )


@job
def daily_ledger_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the ledger stream and maintain the results for each arrival date."""
    env = create_environment(spark)
    records = read_feed(spark, data_dir, "gl_transactions")
    metric_names = [
        "null_journal_ids",
        "null_account_codes",
        "row_count",
        "out_of_range",
    ]
    results_table = env.table("audit.ledger_verdicts")
    sink = followers.check_results_sink(
        results_table,
        {"landed_on": F.col("landed_at").cast("date")},
        dict(zip(metric_names, resolve_checks(LEDGER_RULES), strict=True)),
    )
    input_df = records.select("journal_id", "account_code", "amount", "landed_at")
    _replay_stream(
        env, "gl_transactions", split_by_time(input_df, *_BATCH_ENDS), [sink]
    )
    return results_table.read().select(
        "landed_on",
        "row_count",
        "null_journal_ids",
        "null_account_codes",
        "out_of_range",
        "passed",
    )


@job
def daily_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals by company and account type, retracting lines that are superseded by corrections."""
    env = create_environment(spark)
    accounts = read_feed(spark, data_dir, "gl_accounts")
    aggregator = IncrementalTotals(
        env.table("silver.gl_lines"),
        env.table("gold.gl_daily_totals"),
        LINE_KEY,
        ["posting_date", "entity_code", "account_type"],
        classify=lambda lines: with_account_type(
            lines.withColumn("account_code", tidy_code("account_code")), accounts
        ),
    )
    records = read_feed(spark, data_dir, "gl_transactions")
    input_df = records.drop("cost_center", "invoice_id", "description", "file_name")
    _replay_stream(
        env,
        "gl_transactions",
        split_by_time(input_df, *_BATCH_ENDS),
        followers.totals_sinks(aggregator),
    )
    return aggregator.totals.read()


@job
def daily_invoice_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count supplier invoice records by arrival date and company, including days that are empty or still open."""
    env = create_environment(spark)
    records = read_feed(spark, data_dir, "ap_invoices").select(
        "entity_code", "landed_at"
    )
    counts_table = env.table("audit.daily_arrivals")
    _replay_stream(
        env,
        "ap_invoices",
        split_by_time(records, *_BATCH_ENDS),
        [daily_counts_sink(counts_table, ["entity_code"])],
    )
    return daily_arrivals(counts_table.read(), ["entity_code"])


@job
def run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match run start and end events as they arrive, and maintain alerts for failed, slow and unfinished runs."""
    env = create_environment(spark)
    audit_log = read_feed(spark, data_dir, "audit_log").drop(
        "rows_processed", "error_message", "cluster_id", "notebook_path"
    )
    batches = split_by_time(
        audit_log,
        *_BATCH_ENDS,
        by=F.coalesce("end_time", "start_time", moment(NEXT_YEAR_START)),
    )
    alerts_table = env.table("audit.alerts")
    _replay_stream(
        env,
        "audit_log",
        batches,
        followers.alert_sinks(env.table("audit.watched_runs"), alerts_table),
    )
    return alerts_table.read()


def _replay_stream(
    env: Environment,
    feed: str,
    batches: Sequence[DataFrame],
    sinks: Sequence[TableSink],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> FileStream:
    """Write each batch to the landing folder, then run a new query that resumes from the previous checkpoint."""
    folder = landing_folder(env, feed)

    def read_files(paths: list[str]) -> DataFrame:
        return transform(
            env.spark.read.schema(batches[0].schema).parquet(*map(as_pattern, paths))
        )

    for batch in batches:
        batch.write.parquet(folder, "append")
        stream = FileStream(env.spark, folder, f"{env.root}/intake/{feed}", read_files)
        stream.run(sinks)
    return stream
