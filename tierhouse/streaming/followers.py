"""Streaming table sinks. Their results are independent of batch boundaries, arrival order and restarts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.control.monitoring import alerts
from tierhouse.control.runs import fold_runs
from tierhouse.functions.columns import alias_columns, all_of, column, quoted
from tierhouse.layers.gold import IncrementalTotals
from tierhouse.operators.history import DimensionSpec, build_scd2_history
from tierhouse.operators.joins import semi_join
from tierhouse.quality.rules import InRange, MinRows, NotNull
from tierhouse.quality.validation import observed, passes
from tierhouse.streaming.intake import TableSink
from tierhouse.tables.versioned import VersionedTable
from tierhouse.tables.writes import (
    reduce_into,
    find_new_records,
    replace_by_key,
    upsert_latest,
)


def append_sink(table: VersionedTable) -> TableSink:
    return TableSink(
        table, lambda batch_df, progress: table.append(batch_df, properties=progress)
    )


def deduplicating_sink(table: VersionedTable, id_column: str) -> TableSink:
    """Return a sink that appends records, deduplicated on `id_column` across all batches."""

    def append_new_records(batch_df: DataFrame, progress: Mapping) -> None:
        table.append(find_new_records(table, batch_df, id_column), properties=progress)

    return TableSink(table, append_new_records)


def upsert_sink(table: VersionedTable, keys: Sequence[str], sequence: str) -> TableSink:
    """Return a sink that upserts the record with the highest `sequence` for each non-null key."""
    return TableSink(
        table,
        lambda batch_df, progress: upsert_latest(
            table, batch_df, keys, sequence, progress
        ),
    )


def totals_sinks(totals: IncrementalTotals) -> list[TableSink]:
    """Return sinks that maintain a feed's current lines and their totals."""
    refresh_sink = TableSink(
        totals.totals, lambda _, progress: totals.refresh(progress)
    )
    return [TableSink(totals.lines, totals.merge_lines), refresh_sink]


def scd2_sinks(
    records: VersionedTable, history: VersionedTable, dimension: DimensionSpec
) -> list[TableSink]:
    """Return sinks that maintain an SCD Type 2 history.

    A late record may split or shift versions, so the history of every key in a batch is rebuilt.
    """
    record_keys = [*dimension.keys, dimension.effective]

    def upsert_records(batch_df: DataFrame, progress: Mapping) -> None:
        projected_df = batch_df.select(
            *map(quoted, [*record_keys, dimension.sequence, *dimension.tracked])
        )
        upsert_latest(records, projected_df, record_keys, dimension.sequence, progress)

    history_sink = _derived_table_sink(
        history, records, dimension.keys, lambda df: build_scd2_history(df, dimension)
    )
    return [TableSink(records, upsert_records), history_sink]


def alert_sinks(runs: VersionedTable, active_alerts: VersionedTable) -> list[TableSink]:
    """Return sinks that aggregate a run log into `runs` and keep the alerts not yet cleared in `active_alerts`."""
    runs_sink = TableSink(
        runs,
        lambda batch_df, progress: reduce_into(
            runs, batch_df, ["run_id"], fold_runs, progress
        ),
    )
    return [runs_sink, _derived_table_sink(active_alerts, runs, ["run_id"], alerts)]


def check_results_sink(
    table: VersionedTable,
    groups: Mapping[str, Column],
    checks: Mapping[str, NotNull | InRange | MinRows],
) -> TableSink:
    """Return a sink that maintains, per group, each check's cumulative metric and whether all checks `passed`."""

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy(*map(quoted, groups)).agg(
            *(F.sum(column(name)).alias(name) for name in checks)
        )
        return totals_df.withColumn(
            "passed",
            all_of(passes(check, column(name)) for name, check in checks.items()),
        )

    def merge_batch(batch_df: DataFrame, progress: Mapping) -> None:
        counts_df = batch_df.groupBy(*alias_columns(groups)).agg(
            *(observed(check, batch_df).alias(n) for n, check in checks.items())
        )
        reduce_into(table, counts_df, list(groups), aggregate_counts, progress)

    return TableSink(table, merge_batch)


def _derived_table_sink(
    table: VersionedTable,
    source: VersionedTable,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> TableSink:
    """Return a sink that replaces the rows for a batch's keys by applying `transform` to their rows in `source`."""

    def rebuild(batch_df: DataFrame, progress: Mapping) -> None:
        replace_by_key(
            table,
            batch_df,
            keys,
            transform(semi_join(source.read(), batch_df, keys)),
            progress,
        )

    return TableSink(table, rebuild)
