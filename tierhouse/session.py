"""SparkSession setup and helpers for running concurrent jobs and creating small DataFrames."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session with AQE enabled. If `master` is omitted, spark-submit supplies it."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("tierhouse").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata records without starting Python workers."""
    records_json = F.lit(json.dumps(list(records), default=str))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(records_json, f"array<struct<{schema}>>"))
    )


@contextmanager
def started(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 8,
) -> Iterator[list[Future[Result]]]:
    """Submit independent Spark jobs concurrently. On exit, cancel pending jobs and wait for running ones."""
    pool = ThreadPoolExecutor(workers)
    try:
        yield [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def run_in_parallel(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 8,
) -> list[Result]:
    """Run jobs concurrently and return their results. All jobs finish before the first error is raised."""
    with started(spark, work, items, workers) as futures:
        wait(futures)
    return [future.result() for future in futures]
