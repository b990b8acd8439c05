"""Slowly changing dimensions: SCD Type 2 history, snapshot diffs and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import (
    column,
    concat_matching_names,
    all_not_null,
    quoted,
)
from tierhouse.operators.dedup import get_latest_rows
from tierhouse.operators.joins import lookup, union_all
from tierhouse.operators.ordered import (
    OrderedGroups,
    first_after,
    last_before,
    sum_before,
)


@dataclass(frozen=True)
class DimensionSpec:
    """Column configuration for a slowly changing dimension.

    Each record holds a key's `tracked` values from its `effective` time onwards. Ties on key and effective time are
    resolved by the highest `sequence`. Records with a null key or effective time are skipped.
    """

    keys: Sequence[str]
    effective: str
    tracked: Sequence[str]
    sequence: str = "record_id"

    @property
    def values(self) -> Column:
        return F.struct(*map(quoted, self.tracked))

    def records(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the latest record for each key and effective time."""
        dedup_keys = [*self.keys, self.effective]
        projected = df.select(*map(quoted, [*dedup_keys, self.sequence, *self.tracked]))
        return get_latest_rows(
            projected.where(all_not_null(dedup_keys)), dedup_keys, self.sequence
        )


def build_scd2_history(df: DataFrame, dimension: DimensionSpec) -> DataFrame:
    """Build an SCD Type 2 history with the keys, version_no, tracked values, valid_from, valid_to and is_current.

    A version starts at a key's first record and whenever the tracked values change, using null-safe comparison.
    Arrival order does not matter, and a key's versions have no overlaps or gaps.
    """
    changes = (
        OrderedGroups.of(dimension.records(df), dimension.keys, [dimension.effective])
        .scan(_previous=last_before(dimension.values))
        .where(~F.col("_previous").eqNullSafe(dimension.values))
        .scan(_earlier=sum_before(F.lit(1)), valid_to=first_after(dimension.effective))
    )
    return changes.rows.select(
        *map(quoted, dimension.keys),
        F.expr("int(_earlier + 1) AS version_no"),
        *map(quoted, dimension.tracked),
        column(dimension.effective).alias("valid_from"),
        "valid_to",
        F.expr("valid_to IS NULL AS is_current"),
    )


def new_versions_from_snapshot(
    snapshot: DataFrame, history: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Return new current versions for the keys that are new or changed in `snapshot`.

    Records that are no newer than a key's current version are ignored, which makes replays idempotent.
    """
    current = history.where("is_current").select(
        *map(quoted, dimension.keys),
        dimension.values.alias("_values"),
        F.col("valid_from").alias("_since"),
    )
    is_changed = (column(dimension.effective) > F.col("_since")) & ~F.col(
        "_values"
    ).eqNullSafe(dimension.values)
    return (
        lookup(dimension.records(snapshot), current, dimension.keys)
        .where(F.isnull("_since") | is_changed)
        .select(
            *map(quoted, [*dimension.keys, *dimension.tracked]),
            column(dimension.effective).alias("valid_from"),
            F.lit(True).alias("is_current"),
        )
    )


def apply_new_versions(
    history: DataFrame, new_versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append `new_versions` to `history` and expire the versions they supersede."""
    successors = new_versions.select(
        *map(quoted, keys), F.col("valid_from").alias("_next")
    )
    updated_history = lookup(history, successors, keys).withColumns(
        {
            "valid_to": F.expr("if(is_current, _next, valid_to)"),
            "is_current": F.expr("is_current AND _next IS NULL"),
        }
    )
    return union_all([updated_history.drop("_next"), new_versions])


def diff_snapshots(snapshots: DataFrame, dimension: DimensionSpec) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive full snapshots.

    Rows with the same `effective` time form a snapshot. Each row is exploded into its own snapshot and the next,
    so a single aggregation compares all consecutive pairs, regardless of the number of snapshots.
    """
    time_column = dimension.effective
    snapshot_times = snapshots.select(quoted(time_column)).dropna().distinct()
    next_times = (
        OrderedGroups.of(snapshot_times, [], [time_column])
        .scan(_next=first_after(time_column))
        .rows
    )
    exploded = (
        lookup(
            snapshots.where(all_not_null(dimension.keys)),
            next_times,
            [time_column],
            "inner",
        )
        .select(
            "*",
            F.posexplode(F.array(quoted(time_column), "_next")).alias(
                "_age", "snapshot_at"
            ),
        )
        .where("snapshot_at IS NOT NULL")
    )
    new, old = (
        F.max_by(
            dimension.values, F.when(F.col("_age") == age, column(dimension.sequence))
        )
        for age in (0, 1)
    )
    pairs = exploded.groupBy("snapshot_at", *map(quoted, dimension.keys)).agg(
        old.alias("_old"), new.alias("_new")
    )
    changed_columns = concat_matching_names(
        {
            name: ~F.col("_old")[name].eqNullSafe(F.col("_new")[name])
            for name in dimension.tracked
        }
    )
    return pairs.where("NOT _old <=> _new").select(
        "snapshot_at",
        *map(quoted, dimension.keys),
        F.expr(
            "CASE WHEN _old IS NULL THEN 'insert' WHEN _new IS NULL THEN 'delete' ELSE 'update' END AS change_type"
        ),
        F.when(all_not_null(["_old", "_new"]), changed_columns).alias(
            "changed_columns"
        ),
    )


def as_of_join(
    facts: DataFrame,
    fact_id_column: str,
    as_of_time: Column,
    dimension_df: DataFrame,
    dimension: DimensionSpec,
) -> DataFrame:
    """Add the effective time and tracked values of each fact's latest dimension record strictly before `as_of_time`.

    `fact_id_column` must be unique. Facts and dimension records are unioned into one timeline per key, so each fact
    matches at most one record. Unmatched facts are kept, with nulls.
    """
    dimension_columns = [dimension.effective, *dimension.tracked]
    records = dimension.records(dimension_df).select(
        *map(quoted, dimension.keys),
        column(dimension.effective).alias("_time"),
        F.lit(True).alias("_is_record"),
        F.struct(*map(quoted, dimension_columns)).alias("_record"),
    )
    timeline = union_all(
        [facts.withColumns({"_time": as_of_time, "_is_record": F.lit(False)}), records]
    )
    ordered_timeline = OrderedGroups.of(
        timeline, dimension.keys, ["_time", "_is_record", fact_id_column]
    )
    return (
        ordered_timeline.scan(_found=last_before("_record"))
        .rows.where("NOT _is_record")
        .select(*map(quoted, facts.columns), "_found.*")
    )
