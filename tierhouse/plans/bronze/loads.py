"""Bronze loads driven by the control table: multi-source, single-source, incremental and recovery runs."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.control.sources import Source
from tierhouse.errors import LoadStopped, SourceReadError
from tierhouse.finance.sources import register_standard_sources
from tierhouse.functions.money import total
from tierhouse.functions.times import from_utc_ntz, month_start
from tierhouse.layers.bronze import LINEAGE_COLUMNS, BronzeLoader
from tierhouse.layers.silver import validate_source
from tierhouse.operators.cleanse import cast_to_declared_schema
from tierhouse.operators.joins import lookup, union_all
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import (
    APRIL,
    DATA_FEEDS,
    DECEMBER,
    JULY,
    NEXT_YEAR_START,
    OCTOBER,
    read_feed,
    split_by_time,
)
from tierhouse.plans.replay import (
    create_typed_reader,
    deliver_to_reader,
    split_by_run_time,
    landing_folder,
    create_environment,
    register_feed,
)
from tierhouse.session import run_in_parallel, create_small_dataframe
from tierhouse.sources.delivery import (
    DELIVERY,
    LOSSLESS_CSV_OPTIONS,
    LOSSLESS_CSV_EMPTY_STRING_OPTIONS,
    deliver,
)
from tierhouse.sources.reader import ARCHIVE_SCHEME, SourceReader
from tierhouse.storage import storage_of
from tierhouse.tables.upkeep import optimize
from tierhouse.tables.versioned import VersionedTable


@job
def load_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all active sources in source_id order, failing fast, and return one status row per source."""
    loader, _ = _setup_recorded_sources(spark, data_dir)
    try:
        results = loader.run_all(fail_fast=True)
    except LoadStopped as error:
        results = error.results
    return create_small_dataframe(
        spark, map(vars, results), "source_id string, status string, row_count bigint"
    )


@job
def resume_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all active sources, continuing on failure, in a job that stops halfway and resumes from persisted state.

    Returns one row per active source, with bronze and audit table counts showing that none was loaded twice.
    """
    loader, sources = _setup_recorded_sources(spark, data_dir)
    env = loader.env
    loader.run_all(fail_fast=False, job_id="nightly", stop_after=len(sources) // 2)
    BronzeLoader(env, loader.reader).run_all(fail_fast=False, job_id="nightly")

    success_counts_df = (
        env.audit.read()
        .where("status = 'success'")
        .groupBy("source_id")
        .agg(F.count("*").alias("runs"))
    )
    tables = [
        env.table(name)
        for name in {source.target_table for source in sources}
        if env.has_table(name)
    ]
    bronze_dfs = [
        table.read().selectExpr("_source_id AS source_id") for table in tables
    ]
    row_counts_df = (
        union_all([create_small_dataframe(spark, [], "source_id string"), *bronze_dfs])
        .groupBy("source_id")
        .count()
    )
    return lookup(
        lookup(env.control.active(), success_counts_df, ["source_id"]),
        row_counts_df,
        ["source_id"],
    ).selectExpr(
        "source_id",
        "if(runs IS NULL, 'failed', 'success') AS status",
        "zeroifnull(count) AS row_count",
        "zeroifnull(runs) AS successful_runs",
    )


def _setup_recorded_sources(
    spark: SparkSession, data_dir: str
) -> tuple[BronzeLoader, list[Source]]:
    """Set up the recorded control table and return a loader and the active sources.

    A source whose ID matches a feed reads that feed's rows, written in the source's format. All other sources read
    their archived files.
    """
    env = create_environment(spark).set_up()
    env.control.add_rows(read_feed(spark, data_dir, "file_sources"))

    def resolve_path(source: Source) -> str:
        is_feed = source.source_id in DATA_FEEDS
        return (
            landing_folder(env, source.source_id)
            if is_feed
            else ARCHIVE_SCHEME + source.source_path
        )

    reader = SourceReader(
        spark,
        read_feed(spark, data_dir, "landing_files"),
        csv_options=LOSSLESS_CSV_OPTIONS,
        locate=resolve_path,
    )
    sources = env.control.active_sources()

    def deliver_feed(feed: Source) -> None:
        with suppress(
            SourceReadError
        ):  # Unsupported formats cannot be written; the source's load reports the error.
            deliver_to_reader(reader, read_feed(spark, data_dir, feed.source_id), feed)

    run_in_parallel(
        spark,
        deliver_feed,
        [source for source in sources if source.source_id in DATA_FEEDS],
    )
    return BronzeLoader(env, reader), sources


@job
def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger CSV source by ID from its stored watermark and return the bronze rows with lineage columns."""
    env = create_environment(spark).set_up()
    env.control.add_rows(read_feed(spark, data_dir, "file_sources"))
    reader = replace(
        create_typed_reader(spark),
        locate=lambda source: landing_folder(env, source.source_id),
    )
    source = env.control.source("gl_transactions")
    ledger_df = read_feed(spark, data_dir, "gl_transactions")
    deliver_to_reader(reader, ledger_df, source, named_by="file_name")
    BronzeLoader(env, reader).load(source)
    return (
        env.table(source.target_table)
        .read()
        .select(*ledger_df.drop("file_name", "landed_at").columns, *LINEAGE_COLUMNS)
    )


@job
def incremental_invoice_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four quarterly incremental loads of vendor invoices and return the bronze rows.

    Each load starts from the previous run's time, which shows the drawbacks of a load-time watermark: late-arriving
    rows are never loaded, and future-dated rows are loaded repeatedly.
    """
    env = create_environment(spark).set_up()
    source = register_feed(env, "ap_invoices", "csv", "invoice_date")
    reader = create_typed_reader(spark)
    run_times = [
        day + timedelta(hours=10) for day in (APRIL, JULY, OCTOBER, NEXT_YEAR_START)
    ]
    for run_at, batch_df in zip(
        run_times,
        split_by_run_time(read_feed(spark, data_dir, "ap_invoices"), run_times),
    ):
        deliver_to_reader(reader, batch_df, source)
        BronzeLoader(env.at(run_at), reader).run_source(source.source_id)
    bronze_df = env.table(source.target_table).read()
    return bronze_df.selectExpr(
        "_ingested_at AS run_at",
        "record_id",
        "invoice_id",
        "vendor_id",
        "invoice_date",
        "amount",
    )


@job
def data_watermark_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five customer feed loads with a data-derived watermark and return each run's watermarks and row count."""
    env = create_environment(spark).set_up()
    source = register_feed(env, "customer_feed", "json", "changed_at")
    run_times = [
        APRIL,
        JULY,
        OCTOBER,
        NEXT_YEAR_START,
        NEXT_YEAR_START + timedelta(days=1),
    ]
    runs = []
    source_before = env.control.source(source.source_id)
    for run_at, batch_df in zip(
        run_times,
        split_by_run_time(read_feed(spark, data_dir, "customer_feed"), run_times),
    ):
        deliver(batch_df, source)
        result = BronzeLoader(
            env.at(run_at), create_typed_reader(spark), watermark="data"
        ).load(source_before)
        source_after = env.control.source(source.source_id)
        watermarks = {
            "mark_before": source_before.last_loaded_at,
            "mark_after": source_after.last_loaded_at,
        }
        runs.append({"run_at": run_at, "row_count": result.row_count, **watermarks})
        source_before = source_after
    schema = "run_at timestamp_ntz, mark_before timestamp_ntz, row_count bigint, mark_after timestamp_ntz"
    return create_small_dataframe(spark, runs, schema)


@job
def monthly_folder_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load month-partitioned claims in mid-July and at year end, skipping closed months, and return counts per load."""
    env = create_environment(spark).set_up()
    source = register_feed(env, "expense_claims", "csv", DELIVERY)
    reader = SourceReader(spark, csv_options=LOSSLESS_CSV_OPTIONS, infer_once=True)
    mid_july = JULY + timedelta(days=14)
    for run_at, batch_df in zip(
        (mid_july, NEXT_YEAR_START),
        split_by_time(read_feed(spark, data_dir, "expense_claims"), mid_july),
    ):
        if not batch_df.isEmpty():
            deliver_to_reader(
                reader, batch_df, source, named_by=month_start("landed_at")
            )
            BronzeLoader(env.at(run_at), reader, watermark="data").run_source(
                source.source_id
            )
    return (
        env.read(source.target_table)
        .groupBy(
            F.col(DELIVERY).alias("month_start"),
            F.col("_ingested_at").alias("loaded_at"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.countDistinct("record_id").alias("record_count"),
        )
    )


@job
def full_vendor_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each full vendor master snapshot to bronze in order and return all snapshots, numbered by `load_no`."""
    env = create_environment(spark).set_up()
    register_feed(env, "vendor_master", "parquet")
    source = env.control.source("vendor_master")
    vendors_df = read_feed(spark, data_dir, "vendor_master")
    deliver(vendors_df, source, named_by=F.unix_micros(from_utc_ntz("landed_at")))
    snapshots = sorted(
        storage_of(spark).folders_in(source.source_path),
        key=lambda name: int(name.partition("=")[2]),
    )

    loader, loads = BronzeLoader(env), []
    for load_number, folder in enumerate(snapshots, 1):
        load = loader.write(
            replace(source, source_path=f"{source.source_path}/{folder}")
        )
        loader.complete(load)
        source = replace(source, last_loaded_at=load.mark, updated_at=load.loaded_at)
        loads.append({"load_no": load_number, "_ingested_at": load.loaded_at})
    load_numbers_df = create_small_dataframe(
        spark, loads, "load_no int, _ingested_at timestamp_ntz"
    )
    bronze_df = lookup(
        env.table(source.target_table).read(), load_numbers_df, ["_ingested_at"]
    )
    return bronze_df.select(
        "load_no",
        *vendors_df.drop("file_name", "landed_at").columns,
        *LINEAGE_COLUMNS[1:],
    )


@job
def restart_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a ledger load interrupted between its write and watermark update, and return bronze totals per file."""
    env = create_environment(spark).set_up()
    source = register_feed(env, "gl_transactions", "parquet", "landed_at")
    first_half_df, second_half_df = split_by_time(
        read_feed(spark, data_dir, "gl_transactions"), JULY
    )

    def create_loader() -> BronzeLoader:
        return BronzeLoader(replace(env), create_typed_reader(spark), watermark="data")

    deliver(first_half_df, source)
    create_loader().run_source(source.source_id)
    deliver(second_half_df, source)
    create_loader().write(
        env.control.source(source.source_id)
    )  # Simulate a crash before the run completes.
    create_loader().run_source(
        source.source_id
    )  # The restart recovers the watermark from bronze.
    create_loader().run_source(source.source_id)  # No new rows to load.
    return (
        env.table(source.target_table)
        .read()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.countDistinct("record_id").alias("record_count"),
            total("amount").alias("amount_total"),
        )
    )


@job
def backfill_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the late-arriving records skipped by two incremental ledger loads and return counts per file."""
    env = create_environment(spark).set_up()
    source = register_feed(env, "gl_transactions", "parquet", "posting_date")
    ledger_df = read_feed(spark, data_dir, "gl_transactions")
    for run_at, batch_df in zip(
        (JULY, NEXT_YEAR_START), split_by_time(ledger_df, JULY)
    ):
        deliver(batch_df, source)
        BronzeLoader(env.at(run_at), create_typed_reader(spark)).run_source(
            source.source_id
        )

    bronze_table = env.table(source.target_table)
    version_before = bronze_table.version().version
    BronzeLoader(env, create_typed_reader(spark)).backfill(
        source.source_id, "record_id"
    )
    stages = {
        "source_rows": ledger_df,
        "bronze_rows_before": bronze_table.read(version_before),
        "backfilled": bronze_table.read_appended(version_before, version_before + 1),
        "bronze_rows_after": bronze_table.read(),
    }
    combined_df = union_all(
        df.select("file_name", "amount", F.lit(name).alias("stage"))
        for name, df in stages.items()
    )
    *counts, count_after = (
        F.count_if(F.col("stage") == name).alias(name) for name in stages
    )
    backfilled_amount = total("amount", F.col("stage") == "backfilled").alias(
        "backfilled_amount"
    )
    return combined_df.groupBy("file_name").agg(*counts, backfilled_amount, count_after)


@job
def load_versioned_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load from a versioned table source, ignoring superseded files and uncommitted writes."""
    env = create_environment(spark).set_up()
    source = register_feed(env, "ar_receipts", "delta")
    receipts_df = read_feed(spark, data_dir, "ar_receipts")
    first_batch_df, second_batch_df, uncommitted_df = split_by_time(
        receipts_df, JULY, DECEMBER
    )
    upstream_table = VersionedTable(spark, source.source_path)
    upstream_table.append(first_batch_df)
    upstream_table.append(second_batch_df)
    optimize(upstream_table)
    upstream_table.stage(uncommitted_df)

    BronzeLoader(env).run_source(source.source_id)
    return (
        env.table(source.target_table)
        .read()
        .select(*receipts_df.drop("landed_at").columns, "_source_id", "_load_type")
    )


@job
def load_other_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load XML and ORC customer invoices using only control table config. A source in an unsupported format fails."""
    env = create_environment(spark).set_up()
    invoices_df = read_feed(spark, data_dir, "ar_invoices")
    xml_source = register_feed(env, "ar_edi", "xml")
    orc_source = register_feed(env, "ar_other", "orc")
    xlsx_source = register_feed(
        env, "ar_sheet", "xlsx", source_path=orc_source.source_path
    )
    deliver(invoices_df.where("channel <=> 'edi'"), xml_source)
    deliver(invoices_df.where("NOT channel <=> 'edi'"), orc_source)

    def try_load_source(source: Source) -> list[DataFrame]:
        with suppress(SourceReadError):
            BronzeLoader(env).run_source(source.source_id)
        return (
            [env.read(source.target_table)]
            if env.has_table(source.target_table)
            else []
        )

    schema = f"{invoices_df.drop('landed_at').schema.toDDL()}, _source_id string, _load_type string"
    return union_all(
        cast_to_declared_schema(df, schema)
        for df in chain(
            *run_in_parallel(
                spark, try_load_source, [xml_source, orc_source, xlsx_source]
            )
        )
    )


@job
def onboard_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a dev environment, onboard customer invoices with a single registration, and run the initial load."""
    env = create_environment(spark, "dev").set_up()
    deliver(
        read_feed(spark, data_dir, "ar_invoices"),
        register_feed(env, "ar_invoices", "parquet", "invoice_date"),
    )
    env.set_up()
    BronzeLoader(env).run_all()
    sources_df = env.control.read().select(
        "source_id",
        "file_format",
        "header",
        "target_table",
        "load_type",
        "watermark_column",
        "dq_rules",
        "is_active",
        "last_loaded_at",
    )
    return sources_df.join(
        env.audit.read().select("source_id", "layer", "status", "rows_processed"),
        "source_id",
    )


@job
def standard_sources_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register, load and validate the three standard finance sources, and return the data quality check results."""
    env = create_environment(spark).set_up()
    register_standard_sources(env.control, landing_folder(env, ""))
    sources = env.control.active_sources()
    reader = create_typed_reader(spark, LOSSLESS_CSV_EMPTY_STRING_OPTIONS)
    run_in_parallel(
        spark,
        lambda feed: deliver_to_reader(
            reader, read_feed(spark, data_dir, feed.source_id), feed
        ),
        sources,
    )
    BronzeLoader(env, reader).run_all()
    run_in_parallel(spark, lambda source: validate_source(env, source), sources)
    return env.checks.read().select("source_id", "check_name", "observed", "passed")
