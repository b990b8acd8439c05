"""Intermediate results, written to the folder that the cluster shares as `spark.checkpoint.dir`."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierhouse.errors import TierhouseError
from tierhouse.functions.columns import alias_columns
from tierhouse.session import is_local
from tierhouse.storage import storage_of

_SESSION_FOLDERS: dict[SparkSession, list[str]] = defaultdict(list)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder that every executor reaches. Only a local session may leave `spark.checkpoint.dir` unset."""
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if not is_local(spark):
            raise TierhouseError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_root = _local_scratch_root()
    folder = storage_of(spark).new_folder(scratch_root, label)
    _SESSION_FOLDERS[spark].append(folder)
    return folder


def clear_scratch(spark: SparkSession) -> None:
    """Delete this session's scratch folders. Call only after its results have been stored or read."""
    for folder in _SESSION_FOLDERS.pop(spark, []):
        storage_of(spark).discard(folder)


@cache
def _local_scratch_root() -> str:
    folder = tempfile.mkdtemp(prefix="tierhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def write_with_metrics(
    rows: DataFrame,
    folder: str,
    measures: Mapping[str, Column] | None = None,
    exclude_cols: Sequence[str] = (),
    partition_by: str | None = None,
    max_records_per_file: int | None = None,
) -> dict[str, Any]:
    """Write `rows` to a new Parquet folder, computing `row_count` and `measures` in the same pass.

    Columns in `exclude_cols` can be used in metrics but are not written. Metrics are collected in the write stage,
    so a task retried after executor loss is counted only once.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, F.expr("count(1) AS row_count"), *alias_columns(measures or {})
    )
    writer = (observed_df.drop(*exclude_cols) if exclude_cols else observed_df).write
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        folder, partitionBy=partition_by
    )
    return observation.get


@dataclass(frozen=True)
class MaterializedResult:
    """An intermediate result in the shared scratch folder."""

    rows: DataFrame
    folder: str
    measured: dict[str, Any]

    @property
    def row_count(self) -> int:
        return self.measured["row_count"]

    def discard(self) -> None:
        storage_of(self.rows.sparkSession).discard(self.folder)


def save(
    rows: DataFrame,
    measures: Mapping[str, Column] | None = None,
    split_by: str | None = None,
) -> MaterializedResult:
    """Materialize `rows` in a scratch folder and truncate the lineage.

    Unlike a cache, the copy survives executor loss, and Spark plans downstream joins using its actual size.
    The output is partitioned by `split_by`, which must be the last column, so filters on it can prune partitions.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    metrics = write_with_metrics(rows, folder, measures, partition_by=split_by)
    return MaterializedResult(
        spark.read.schema(rows.schema).parquet(folder), folder, metrics
    )


@contextmanager
def saved_for_now(
    rows: DataFrame,
    measures: Mapping[str, Column] | None = None,
    split_by: str | None = None,
) -> Iterator[MaterializedResult]:
    """Like `save`, but delete the result on exit. It must not be read after the `with` block."""
    result = save(rows, measures, split_by)
    try:
        yield result
    finally:
        result.discard()
