"""Repartitioning and clustering, mainly to control data file layout."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tierhouse.functions.columns import quoted
from tierhouse.operators.ranges import RangeBoundaries, sample_for_ranges
from tierhouse.scratch import saved_for_now
from tierhouse.session import run_in_parallel, shuffle_partitions
from tierhouse.storage import input_file_count, storage_of

_EXTRA_BITS = 2
_SCALAR_TYPES = (NumericType, StringType, DateType, TimestampType, TimestampNTZType)

# In compressed bytes: the minimum size that justifies a separate task, and the size at which Spark creates one itself.
_SMALLEST_SHARE = 256 << 10
_SMALLEST_SPLIT = 4 << 20


def zorder(
    df: DataFrame,
    columns: Sequence[str],
    n_segments: int,
    n_partitions: int,
    row_count: int,
    row_id_column: str,
) -> DataFrame:
    """Z-order rows so that each of `n_segments` curve segments covers a narrow range of every column in `columns`.

    The Z-value interleaves the bits of each value's rank rather than the value itself, so it works for any orderable
    type and distribution. `row_id_column` must be a well-distributed number that differs between duplicate rows. It
    breaks ties, so a hot value can span as many partitions as needed. All range boundaries come from one sample of
    these columns, so the other columns are read only once. With a single column, this reduces to a plain sort.
    """
    if len(columns) == 1:
        (name,) = map(quoted, columns)
        return df.repartitionByRange(
            n_partitions, name, quoted(row_id_column)
        ).sortWithinPartitions(name)
    min_bits = -(-n_segments.bit_length() // len(columns))
    bits_per_column = max(min(min_bits + _EXTRA_BITS, 62 // len(columns)), 1)
    sort_keys = {
        f"_rank_{i}": F.struct(
            quoted(name), F.xxhash64(quoted(row_id_column), F.lit(name)).alias("_tie")
        )
        for i, name in enumerate(columns)
    }
    z_value_sql = " + ".join(
        f"shiftleft(bigint(getbit({rank_column}, {bit})), {bit * len(columns) + i})"
        for bit in range(bits_per_column)
        for i, rank_column in enumerate(reversed(sort_keys))
    )
    partition_key = F.struct("_curve", quoted(row_id_column))

    def with_z_value(input_df: DataFrame) -> DataFrame:
        for boundaries, (rank_column, sort_key) in zip(
            rank_boundaries, sort_keys.items()
        ):
            input_df = boundaries.number(input_df, sort_key, rank_column)
        return input_df.withColumn("_curve", F.expr(z_value_sql)).drop(*sort_keys)

    projected = df.select(*map(quoted, [*columns, row_id_column]))
    with saved_for_now(
        sample_for_ranges(projected, max(1 << bits_per_column, n_partitions), row_count)
    ) as sample:
        compute_boundaries = partial(
            RangeBoundaries.of,
            sample.rows,
            ranges=1 << bits_per_column,
            row_count=sample.row_count,
        )
        rank_boundaries = run_in_parallel(
            df.sparkSession, compute_boundaries, sort_keys.values()
        )
        partition_boundaries = RangeBoundaries.of(
            with_z_value(sample.rows), partition_key, n_partitions, sample.row_count
        )
    assigned = partition_boundaries.number(
        with_z_value(df), partition_key, "_partition"
    )
    return (
        assigned.repartitionById(n_partitions, "_partition")
        .sortWithinPartitions("_curve")
        .drop("_curve", "_partition")
    )


def content_hash(df: DataFrame) -> Column:
    """Return a deterministic hash of each row's scalar columns. Distinct rows may collide."""
    scalar_columns = (
        field.name for field in df.schema if isinstance(field.dataType, _SCALAR_TYPES)
    )
    return F.xxhash64(F.lit(0), *map(quoted, scalar_columns))


def repartition_by_range(
    df: DataFrame, columns: Sequence[str], n_partitions: int
) -> DataFrame:
    """Range-partition by `columns`, adding a salt so that a hot value can span as many partitions as needed.

    The salt is derived from the input partition id and the row contents, so it is stable across task retries.
    """
    salted = df.withColumn("_tie", F.xxhash64(F.spark_partition_id(), content_hash(df)))
    return salted.repartitionByRange(n_partitions, *map(quoted, columns), "_tie").drop(
        "_tie"
    )


def repartition_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition scanned rows for a partitioned write. Most values produce one file, and hot values several.

    Small partitions are not coalesced, since writing a file has a fixed overhead regardless of its size.
    """
    with_source_partition = df.withColumn("_origin", F.spark_partition_id())
    n_partitions = shuffle_partitions(df.sparkSession)
    return with_source_partition.repartitionByRange(
        n_partitions, quoted(partition_column), "_origin"
    ).drop("_origin")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split, to parallelize expensive text processing.

    Large inputs are returned unchanged, so this never shuffles more than a few megabytes per core.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if (file_count := input_file_count(df)) >= cores:
        return df
    total_bytes = sum(
        storage_of(spark).usage(unquote(file))[1] for file in df.inputFiles()
    )
    n_partitions = min(total_bytes // _SMALLEST_SHARE, cores)
    return (
        df.repartition(n_partitions)
        if file_count < n_partitions and total_bytes < cores * _SMALLEST_SPLIT
        else df
    )
