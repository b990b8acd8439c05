"""Subtotals, distinct counts, exact quantiles and interval overlaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns, column, quoted
from tierhouse.operators.ordered import OrderedGroups, sum_after, sum_before
from tierhouse.operators.skew import hot_key_condition


def aggregate_grouping_sets(
    df: DataFrame, grains: Mapping[str, Sequence[str]], **measures: Column
) -> DataFrame:
    """Aggregate at several grains at once; the `grain` column distinguishes subtotals from groups with null keys.

    `grains` maps each label to its grouping columns. A grain with no columns returns a row even for empty input.
    This relies on adding an all-null padding row, so measures must ignore nulls: count a column, not `*`.
    """
    dimensions = list(
        dict.fromkeys(name for names in grains.values() for name in names)
    )
    padding = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("_real")
    )
    padded = df.withColumn("_real", F.lit(True)).unionByName(
        padding, allowMissingColumns=True
    )

    def grouping_id(names: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in names
        )

    grain = F.coalesce(
        *(
            F.when(F.col("_grouping") == grouping_id(names), label)
            for label, names in grains.items()
        )
    )
    return (
        padded.groupingSets(
            [list(map(column, names)) for names in grains.values()],
            *map(column, dimensions),
        )
        .agg(
            F.grouping_id().alias("_grouping"),
            F.bool_or("_real").alias("_has_rows"),
            *alias_columns(measures),
        )
        .where(F.col("_has_rows") | (F.col("_grouping") == grouping_id([])))
        .select(grain.alias("grain"), *map(quoted, [*dimensions, *measures]))
    )


def with_distinct_count(
    df: DataFrame, keys: Sequence[str], distinct_column: str, **measures: Column
) -> DataFrame:
    """Compute `measures` and the `distinct_count` of `distinct_column` per key. That column must be non-null.

    Spark's built-in distinct count shuffles all rows twice, which mitigates skew, so it is used for hot keys. Other
    keys, most of which have only a row or two, use a window, which shuffles once and takes half the time.
    """
    is_hot_key = hot_key_condition(df, keys)
    key_columns = list(map(quoted, keys))
    ordered_window = Window.partitionBy("_digest", *key_columns).orderBy(
        quoted(distinct_column)
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_skewed = (
        (df if is_hot_key is None else df.where(~is_hot_key))
        .withColumn(
            "_digest", F.xxhash64(*key_columns)
        )  # Sorting is fastest when the first column distinguishes keys.
        .select(
            *key_columns,
            *(
                measure.over(unbounded_window).alias(name)
                for name, measure in measures.items()
            ),
            F.dense_rank().over(ordered_window).cast("bigint").alias("distinct_count"),
            (
                F.row_number().over(ordered_window)
                == F.count("*").over(unbounded_window)
            ).alias("_last"),
        )
        .where("_last")
        .drop("_last")
    )
    if is_hot_key is None:
        return non_skewed
    distinct_count = F.countDistinct(quoted(distinct_column)).alias("distinct_count")
    return non_skewed.unionByName(
        df.where(is_hot_key)
        .groupBy(*key_columns)
        .agg(*alias_columns(measures), distinct_count)
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_column: str, **percentiles: int
) -> DataFrame:
    """Compute `value_count` and each percentile P per key, as the non-null value at rank ceil(P * n / 100).

    Unlike Spark's exact `percentile`, this never buffers a whole group in one task: it counts each distinct value
    first, then takes a cumulative sum of the counts in value order.
    """
    counts = (
        df.where(column(value_column).isNotNull())
        .groupBy(*map(quoted, [*keys, value_column]))
        .agg(F.count("*").alias("_n"))
    )
    ranked = (
        OrderedGroups.of(counts, keys, [value_column])
        .scan(_below=sum_before("_n"), _above=sum_after("_n"))
        .rows
    )
    percentile_exprs = {
        name: F.min(
            F.when(
                F.expr(
                    f"100 * (_below + _n) >= {percentile:d} * (_below + _n + _above)"
                ),
                column(value_column),
            )
        )
        for name, percentile in percentiles.items()
    }
    return ranked.groupBy(*map(quoted, keys)).agg(
        F.sum("_n").alias("value_count"), *alias_columns(percentile_exprs)
    )


def overlap_counts(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    start_column: str,
    end_column: str,
) -> DataFrame:
    """Return positive-length intervals with their `overlap_count` within each key. Adjacent intervals do not overlap.

    Uses a sweep line to avoid a self-join: the count is the number of intervals that start before this one ends,
    minus those that end at or before its start, minus one for the interval itself.
    """
    intervals = df.where(column(end_column) > column(start_column))
    endpoints = intervals.select(
        "*",
        F.posexplode(F.array(quoted(end_column), quoted(start_column))).alias(
            "_starts", "_time"
        ),
    )
    running_counts = OrderedGroups.of(
        endpoints, keys, ["_time", "_starts", id_column]
    ).scan(_started=sum_before("_starts"), _ended=sum_before(1 - F.col("_starts")))
    overlap_count = F.expr(
        "sum(if(_starts = 1, -_ended, _started)) - 1 AS overlap_count"
    )
    return running_counts.rows.groupBy(*map(quoted, df.columns)).agg(overlap_count)
