"""Jobs that ingest and inspect raw text files in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.control.sources import get_latest_registrations
from tierhouse.environment import Environment
from tierhouse.functions.times import quarter_start
from tierhouse.layers.bronze import BronzeLoader
from tierhouse.operators.cleanse import cast_to_declared_schema, json_field
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import read_feed
from tierhouse.plans.replay import split_by_period, create_environment, register_feed
from tierhouse.session import create_small_dataframe
from tierhouse.sources import inspection
from tierhouse.sources.archive import files_under
from tierhouse.sources.reader import ARCHIVE_SCHEME, SourceReader


@job
def load_bank_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load semicolon-delimited files with headers, quoted fields and ragged rows into a typed bronze table."""
    files_df = _folder(spark, data_dir, "bank_statements")
    bronze_df = _load_archived_source(
        create_environment(spark).set_up(),
        "bank_statements",
        _as_single_batch(files_df),
        "csv",
        delimiter=";",
    )
    return cast_to_declared_schema(
        bronze_df,
        """line_id bigint, bank_account string, value_date date, amount double, counterparty string,
        narrative string, _source_file string""",
    )


@job
def load_payroll_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load headerless delimited files, naming the columns by position."""
    files_df = _folder(spark, data_dir, "payroll_postings")
    env = create_environment(spark).set_up()
    bronze_df = _load_archived_source(
        env,
        "payroll_postings",
        _as_single_batch(files_df),
        "csv",
        delimiter="|",
        header=False,
    )
    return cast_to_declared_schema(
        bronze_df,
        "_c0 bigint, _c1 string, _c2 date, _c3 string, _c4 double, _source_file string",
    )


@job
def load_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load nested JSON Lines files with a single inferred schema, keeping corrupt records instead of failing."""
    files_df = _folder(spark, data_dir, "purchase_orders")
    bronze_df = _load_archived_source(
        create_environment(spark).set_up(),
        "purchase_orders",
        _as_single_batch(files_df),
        "json",
    )
    return bronze_df.select(
        json_field(bronze_df, "order_id", "bigint").alias("order_id"),
        json_field(bronze_df, "ordered_at", "string").alias("ordered_at"),
        json_field(bronze_df, "approved", "boolean").alias("approved"),
        json_field(bronze_df, "supplier.name", "string").alias("supplier_name"),
        json_field(bronze_df, "supplier.country", "string").alias("supplier_country"),
        F.array_size(json_field(bronze_df, "lines", "array")).alias("line_count"),
        json_field(bronze_df, "_corrupt_record", "string").alias("_corrupt_record"),
        "_source_file",
    )


@job
def load_card_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quarterly batches with schema drift (added, dropped, reordered and widened columns) into one table."""
    quarterly_batches = split_by_period(
        _folder(spark, data_dir, "card_charges"), quarter_start("landed_at")
    )
    return cast_to_declared_schema(
        _load_archived_source(
            create_environment(spark).set_up(), "card_charges", quarterly_batches, "csv"
        ),
        """charge_id bigint, charged_on date, amount double, auth_code bigint, batch_ref bigint, fee double,
        terminal string, merchant string, contactless boolean, _source_file string""",
    )


@job
def card_charge_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load card charges in quarterly batches and return the bronze columns that each load added or widened."""
    env = create_environment(spark).set_up()
    _load_archived_source(
        env,
        "card_charges",
        split_by_period(
            _folder(spark, data_dir, "card_charges"), quarter_start("landed_at")
        ),
        "csv",
    )
    return env.schemas.read().select(
        "version", "ordinal", "column_name", "previous_type", "data_type"
    )


@job
def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from all active CSV and JSON sources, with their file and line number."""
    sources_df = get_latest_registrations(
        read_feed(spark, data_dir, "file_sources")
    ).where("is_active")
    quarantine = create_environment(spark).table("quarantine.malformed_lines")
    quarantine.append(
        inspection.malformed_lines(
            read_feed(spark, data_dir, "landing_files"), sources_df
        )
    )
    return quarantine.read()


@job
def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing zone file's source and size, flagging unmatched files and duplicate deliveries."""
    sources_df = get_latest_registrations(read_feed(spark, data_dir, "file_sources"))
    return inspection.manifest(read_feed(spark, data_dir, "landing_files"), sources_df)


def _folder(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return files_under(read_feed(spark, data_dir, "landing_files"), f"landing/{name}/")


def _as_single_batch(files_df: DataFrame) -> list[DataFrame]:
    return [] if files_df.isEmpty() else [files_df]


def _load_archived_source(
    env: Environment, name: str, batches: list[DataFrame], file_format: str, **config
) -> DataFrame:
    """Register an archived folder as a source, load each batch of files, and return its bronze rows."""
    source = register_feed(
        env, name, file_format, source_path=f"{ARCHIVE_SCHEME}landing/{name}/", **config
    )
    for files_df in batches:
        BronzeLoader(env, SourceReader(env.spark, archive=files_df)).run_source(name)
    return (
        env.table(source.target_table).read()
        if batches
        else create_small_dataframe(env.spark, [], "_source_file string")
    )
