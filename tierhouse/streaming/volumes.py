"""Daily ingestion volumes, from incrementally maintained counts that include all late-arriving rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import column, quoted
from tierhouse.functions.times import moment
from tierhouse.operators.joins import distinct_keys, lookup
from tierhouse.streaming.intake import TableSink
from tierhouse.tables.versioned import VersionedTable
from tierhouse.tables.writes import reduce_into


def daily_counts_sink(
    table: VersionedTable, group_by: Sequence[str], landed_at: str = "landed_at"
) -> TableSink:
    """Return a sink that maintains the row count and first and last arrival times per UTC arrival date and group."""
    keys = ["landed_on", *group_by]
    arrival_time = column(landed_at)
    aggs = {"row_count": F.sum, "first_landed_at": F.min, "last_landed_at": F.max}

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*map(quoted, keys)).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
        )

    def merge_batch(batch_df: DataFrame, progress: Mapping) -> None:
        increments_df = batch_df.select(
            arrival_time.cast("date"),
            *map(quoted, group_by),
            F.lit(1).cast("bigint"),
            arrival_time,
            arrival_time,
        )
        reduce_into(
            table, increments_df.toDF(*keys, *aggs), keys, aggregate_counts, progress
        )

    return TableSink(table, merge_batch)


def daily_arrivals(
    counts_df: DataFrame,
    group_by: Sequence[str],
    grace_period: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Return the stored counts for every group and every day in the observed date range, filling gaps with 0.

    A day `is_final` once data has arrived at least `grace_period` after it ends. A low count then indicates an
    incomplete delivery.
    """
    first_day, latest_arrival = counts_df.select(
        F.min("landed_on"), F.max("last_landed_at")
    ).first()
    if latest_arrival is None:
        return counts_df.withColumn("is_final", F.lit(False))
    days = F.explode(F.sequence(F.lit(first_day), F.lit(latest_arrival.date()))).alias(
        "landed_on"
    )
    calendar_df = distinct_keys(counts_df, group_by).select(
        days, *map(quoted, group_by)
    )
    filled_df = lookup(
        calendar_df, counts_df, ["landed_on", *group_by], match_nulls=True
    ).fillna({"row_count": 0})
    is_final = F.coalesce(
        F.col("landed_on") < moment(latest_arrival - grace_period).cast("date"),
        F.lit(False),
    )
    return filled_df.unionByName(counts_df.where("landed_on IS NULL")).withColumn(
        "is_final", is_final
    )
