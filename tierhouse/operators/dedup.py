"""Skew-tolerant deduplication. No operator here shuffles all the rows of a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import column, all_not_null, quoted
from tierhouse.operators.aggregates import with_distinct_count


def get_latest_rows(
    df: DataFrame, keys: Sequence[str | Column], *order_by: str | Column
) -> DataFrame:
    """Return the row with the highest `order_by` per key, ranking nulls lowest. Null keys are grouped like any other.

    Spark plans "row_number = 1" as a group limit on both sides of the shuffle, so each task shuffles only one row
    per key. This is about twice as fast as `max_by` on wide rows, and column pruning still applies.
    """
    window = Window.partitionBy(*map(column, keys)).orderBy(
        *(column(name).desc() for name in order_by)
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id. Assumes that ids are non-null and that rows with the same id are exact duplicates."""
    return get_latest_rows(df, [id_column], id_column)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Like `get_latest_rows`, but treat each record with a null key column as its own group and keep it once."""
    return get_latest_rows(df, [*keys, _alone(keys, sequence_column)], sequence_column)


def get_latest_with_counts(
    df: DataFrame, keys: Sequence[str], sequence_column: str, landed_at_column: str
) -> DataFrame:
    """Like `get_latest_records`, but also return each key's `record_count` and `first_landed_at`."""
    aggregated = with_distinct_count(
        df.withColumn("_alone", _alone(keys, sequence_column)),
        [*keys, "_alone"],
        sequence_column,
        _newest=F.max_by(F.struct(*map(quoted, df.columns)), quoted(sequence_column)),
        first_landed_at=F.min(quoted(landed_at_column)),
    )
    return aggregated.selectExpr(
        "_newest.*", "distinct_count AS record_count", "first_landed_at"
    )


def deduplicate_deliveries(
    df: DataFrame, sequence_column: str, file_column: str, landed_at_column: str
) -> DataFrame:
    """Deduplicate on all but the three delivery columns. Keep the first row and add `copy_count` and `file_count`."""
    delivery_columns = (sequence_column, file_column, landed_at_column)
    aggregated = with_distinct_count(
        df,
        [name for name in df.columns if name not in delivery_columns],
        file_column,
        _first=F.min_by(
            F.struct(*map(quoted, delivery_columns)), quoted(sequence_column)
        ),
        copy_count=F.count("*"),
    )
    flattened = aggregated.select("*", "_first.*")
    return flattened.selectExpr(
        *map(quoted, df.columns), "copy_count", "distinct_count AS file_count"
    )


def get_latest_load(df: DataFrame, loaded_at_column: str = "_ingested_at") -> DataFrame:
    """Return the most recent load from the append-only history of a full-load source."""
    return df.where(
        column(loaded_at_column) == df.select(F.max(column(loaded_at_column))).scalar()
    )


def _alone(keys: Sequence[str], sequence_column: str) -> Column:
    return F.when(~all_not_null(keys), column(sequence_column))
