"""Skew-tolerant ordered window functions (lag, lead, running sum).

A standard window sends all rows for a key to one task. This module splits hot keys into contiguous slices,
evaluates the window within each slice, then combines the result with one small aggregate from each preceding slice.
Results are identical to those of a standard window, which is used directly when there are no hot keys.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns, column
from tierhouse.operators.joins import lookup
from tierhouse.operators.ranges import RangeBoundaries
from tierhouse.scratch import save
from tierhouse.session import shuffle_partitions
from tierhouse.settings import MIN_SLICE_ROWS

_SLICES_PER_PARTITION = 4
_SLICE = "_slice"


@dataclass(frozen=True)
class Scan:
    """An exclusive scan: a window aggregate over preceding rows, or following rows if `backwards` is set."""

    value: Column
    summarise: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def last_before(value: str | Column) -> Scan:
    """Build a scan for the last non-null value in the preceding rows. For a non-null struct, this equals `lag`."""
    return Scan(
        column(value),
        lambda values, window: F.last(values, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda acc, x: F.coalesce(x, acc),
    )


def first_after(value: str | Column) -> Scan:
    """Build a scan for the first non-null value in the following rows."""
    return replace(last_before(value), backwards=True)


def sum_before(value: str | Column) -> Scan:
    """Build a scan for the running sum of the preceding rows, or 0 if there are none."""
    return Scan(
        column(value),
        lambda values, window: F.zeroifnull(
            F.sum(values).over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        lambda acc, x: F.zeroifnull(acc) + F.zeroifnull(x),
    )


def sum_after(value: str | Column) -> Scan:
    return replace(sum_before(value), backwards=True)


def values_before(value: str | Column, count: int) -> Scan:
    """Build a scan that collects the previous `count` values, oldest first (fewer near the start of a group)."""

    def take_last(values: Column) -> Column:
        return F.reverse(F.slice(F.reverse(values), 1, count))

    return Scan(
        F.array(column(value)),
        lambda values, window: take_last(
            F.flatten(F.collect_list(values).over(window.rowsBetween(-count, -1)))
        ),
        lambda acc, x: F.coalesce(take_last(F.concat(acc, x)), x),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`, which must be unique within a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_hot_keys: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Materialize `df` and slice every key that would fill about half a shuffle partition or more."""
        spark, materialized = df.sparkSession, save(df)
        num_slices = min(
            materialized.row_count // MIN_SLICE_ROWS.of(spark),
            _SLICES_PER_PARTITION * shuffle_partitions(spark),
        )
        if num_slices > 2:
            key_hash = F.xxhash64(F.lit(0), *map(column, keys))
            sort_key = F.struct(key_hash.alias("_key"), *map(column, order))
            boundaries = RangeBoundaries.of(
                materialized.rows, sort_key, num_slices, materialized.row_count
            )
            hot_key_hashes = [
                key
                for key, count in Counter(
                    boundary["_key"] for boundary in boundaries.values
                ).items()
                if count > 1
            ]
            if hot_key_hashes:
                sliced_df = boundaries.number(materialized.rows, sort_key, _SLICE)
                return cls(
                    sliced_df.withColumn(
                        _SLICE, F.when(key_hash.isin(hot_key_hashes), F.col(_SLICE))
                    ),
                    keys,
                    order,
                    True,
                )
        return cls(materialized.rows, keys, order, False)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows for a subsequent scan, preserving their slice assignments."""
        filtered_df = self.sliced.where(condition)
        return replace(
            self, sliced=save(filtered_df).rows if self.has_hot_keys else filtered_df
        )

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan."""
        partition_columns = [*self.keys, _SLICE] if self.has_hot_keys else self.keys
        window_exprs = {
            name: scan.summarise(
                scan.value, _window(partition_columns, self.order, scan)
            )
            for name, scan in scans.items()
        }
        scanned_df = self.sliced.withColumns(window_exprs)
        return replace(
            self,
            sliced=(
                self._across_slices(scanned_df, scans)
                if self.has_hot_keys
                else scanned_df
            ),
        )

    def _across_slices(
        self, scanned_df: DataFrame, scans: dict[str, Scan]
    ) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        sort_key = F.struct(*map(column, self.order))
        slice_aggs = {
            name: (F.min_by if scan.backwards else F.max_by)(
                scan.combine(column(name), scan.value), sort_key
            )
            for name, scan in scans.items()
        }
        slice_aggs_df = (
            scanned_df.where(F.isnotnull(_SLICE))
            .groupBy(*map(column, slice_keys))
            .agg(*alias_columns(slice_aggs))
        )
        prefix_exprs = {
            f"_far_{name}": scan.summarise(
                column(name), _window(self.keys, [_SLICE], scan)
            )
            for name, scan in scans.items()
        }
        # Safe to broadcast: one row per hot-key slice, bounded by the shuffle partition count regardless of data size.
        prefix_df = F.broadcast(
            slice_aggs_df.select(*map(column, slice_keys), *alias_columns(prefix_exprs))
        )
        combined_exprs = {
            name: scan.combine(column(f"_far_{name}"), column(name))
            for name, scan in scans.items()
        }
        return (
            lookup(scanned_df, prefix_df, slice_keys, match_nulls=True)
            .withColumns(combined_exprs)
            .drop(*prefix_exprs)
        )


def _window(keys: Sequence[str], order: Sequence[str], scan: Scan) -> WindowSpec:
    direction = F.desc if scan.backwards else F.asc
    return Window.partitionBy(*map(column, keys)).orderBy(
        *(direction(column(name)) for name in order)
    )
