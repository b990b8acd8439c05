"""Helpers for replaying recorded feeds in a new environment as they were originally delivered."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from tierhouse.control.sources import Source
from tierhouse.environment import Environment
from tierhouse.plans.feeds import DATA_FEEDS, split_by_time
from tierhouse.scratch import create_scratch_folder
from tierhouse.sources.delivery import LOSSLESS_CSV_OPTIONS, deliver
from tierhouse.sources.reader import SourceReader


def create_environment(spark: SparkSession, name: str = "prod") -> Environment:
    """Create an empty environment in the shared scratch folder."""
    return Environment(spark, create_scratch_folder(spark, "lake"), name)


def register_feed(
    env: Environment,
    feed: str,
    file_format: str,
    watermark_column: str | None = None,
    **overrides,
) -> Source:
    """Register a feed with its own landing folder. Loads are incremental if it has a watermark column, else full."""
    config = {
        "source_id": feed,
        "source_path": landing_folder(env, feed),
        "file_format": file_format,
        "target_table": f"bronze.{feed}",
        "load_type": "incremental" if watermark_column else "full",
        "watermark_column": watermark_column,
        **overrides,
    }
    env.control.register(**config)
    return Source(**config)


def landing_folder(env: Environment, feed: str) -> str:
    return f"{env.root}/landing/{feed}"


def create_typed_reader(
    spark: SparkSession, csv_options: Mapping[str, str] = LOSSLESS_CSV_OPTIONS
) -> SourceReader:
    """Create a reader with explicit feed schemas to preserve decimal precision and avoid a schema inference pass."""
    return SourceReader(spark, schemas=DATA_FEEDS, csv_options=csv_options)


def deliver_to_reader(
    reader: SourceReader,
    df: DataFrame,
    source: Source,
    named_by: str | Column | None = None,
) -> None:
    """Write `df` to the reader's path for `source` and add the required read options to `reader`."""
    reader.options.setdefault(source.source_id, {}).update(
        deliver(df, reader.located(source), named_by)
    )


def split_by_run_time(df: DataFrame, run_times: list[datetime]) -> list[DataFrame]:
    """Return one batch per run, containing the rows that landed after the previous run and at or before this one."""
    return split_by_time(df, *(run_at + timedelta.resolution for run_at in run_times))[
        :-1
    ]


def split_by_period(df: DataFrame, period_start: Column) -> list[DataFrame]:
    """Return one batch per non-empty `landed_at` period, oldest first."""
    period_rows = df.select(period_start).distinct().collect()
    cutoffs = sorted(
        datetime.combine(start, time()) if type(start) is date else start
        for (start,) in period_rows
    )
    return split_by_time(df, *cutoffs)[1:]
