"""Key-based table writes. Each write commits one version.

Regardless of its size, a batch rewrites only the folders that contain its keys, and range-partitions the output by
key. Over time, cold keys end up in folders that later batches skip. Key column names are case-insensitive.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tierhouse.errors import ConcurrentWriteError, MergeConflictError
from tierhouse.functions.columns import all_of, column, all_not_null, quoted
from tierhouse.operators.dedup import get_latest_rows, deduplicate_by_id
from tierhouse.operators.history import (
    DimensionSpec,
    build_scd2_history,
    apply_new_versions,
    new_versions_from_snapshot,
)
from tierhouse.operators.joins import (
    distinct_keys,
    filter_to_key_range,
    union_all,
    semi_join,
    anti_join,
)
from tierhouse.operators.merge import OUTCOME, validate_merge, merge_range_partitioned
from tierhouse.tables.markers import Version
from tierhouse.tables.rewrite import rewriting
from tierhouse.tables.schema import cast_to_schema, widen_type
from tierhouse.tables.versioned import VersionedTable

MERGE_VERSION = "_merged_in"
MERGE_OUTCOME = "_merged_as"


def load_by_key(
    table: VersionedTable, rows: DataFrame, keys: Sequence[str], operation: str = "load"
) -> Version:
    """Create a table from `rows`, range-partitioned by `keys` so that even the first merge skips most of the data."""
    if table.exists():
        raise ConcurrentWriteError(f"{table.path} has been started already")
    with rewriting(table, rows, keys) as rewrite:
        return rewrite.publish(
            rewrite.stage(rewrite.arranged(rewrite.batch.rows)), None, operation
        )


def merge_into(
    table: VersionedTable,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    *,
    track: bool = False,
    properties: Mapping | None = None,
) -> Version:
    """Upsert `batch` into an existing table; see `merge_rows`. None or empty `update_columns` updates all columns.

    If multiple batch rows match one target row, `MergeConflictError` is raised and the table is left unchanged. With
    `track`, changed rows record the version in `MERGE_VERSION` and "updated" or "inserted" in `MERGE_OUTCOME`.
    """
    validate_merge(batch, keys, update_columns)
    next_version = table.version().version + 1
    with rewriting(table, _cast_to_table_schema(table, batch), keys) as rewrite:
        target_df = _cast_to_table_schema(table, rewrite.rows, batch)
        row_count = rewrite.row_count + rewrite.batch.row_count
        merged_df = merge_range_partitioned(
            target_df,
            rewrite.batch.rows,
            keys,
            update_columns,
            rewrite.ranges.tasks,
            row_count,
        )
        if track:
            merged_df = _with_merge_metadata(merged_df, next_version)
        outcome_counts = {
            name: F.count_if(F.col(OUTCOME) == name)
            for name in ("updated", "inserted", "conflict")
        }
        staged = rewrite.stage(merged_df, measures=outcome_counts, omit=[OUTCOME])
    if staged.measured["conflict"]:
        table.abandon(staged)
        raise MergeConflictError(
            f"{staged.measured['conflict']} rows of {table.path} are matched by several batch rows"
        )
    return rewrite.publish(
        staged,
        properties,
        updated=staged.measured["updated"],
        inserted=staged.measured["inserted"],
    )


def last_merge_outcomes(table: VersionedTable) -> DataFrame:
    """Return the current rows with their `outcome` in this version's tracked merge: updated, inserted or kept."""
    version = table.version().version
    outcome = F.when(F.col(MERGE_VERSION) == version, F.col(MERGE_OUTCOME)).otherwise(
        "kept"
    )
    return (
        table.read(version)
        .withColumn("outcome", outcome)
        .drop(MERGE_VERSION, MERGE_OUTCOME)
    )


def reduce_into(
    table: VersionedTable,
    batch: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    properties: Mapping | None = None,
) -> Version:
    """Reduce a batch into a table that has one row per key, using null-safe key matching.

    `reducer` must return at most one row per key. Pre-aggregating a subset of the rows must not change its result.
    """
    with rewriting(
        table, reducer(_cast_to_table_schema(table, batch)), keys, match_nulls=True
    ) as rewrite:
        # Each key has at most two rows at this point, so the reducer can reuse the range-partitioning shuffle.
        combined_df = union_all(
            [
                _cast_to_table_schema(table, rewrite.rows, rewrite.batch.rows),
                rewrite.batch.rows,
            ]
        )
        partitioned_df = combined_df.repartitionByRange(
            rewrite.ranges.tasks, *map(quoted, keys)
        )
        return rewrite.publish(
            rewrite.stage(reducer(partitioned_df) if rewrite.parts else partitioned_df),
            properties,
        )


def upsert_latest(
    table: VersionedTable,
    records: DataFrame,
    keys: Sequence[str],
    sequence_by: str | Column,
    properties: Mapping | None = None,
) -> Version:
    """Upsert the record with the highest `sequence_by` per non-null key. Duplicate and stale records are ignored."""
    valid_df = records.where(all_not_null(keys))
    return reduce_into(
        table,
        valid_df,
        keys,
        lambda df: get_latest_rows(df, keys, sequence_by),
        properties,
    )


def add_to_totals(
    table: VersionedTable,
    deltas: DataFrame,
    keys: Sequence[str],
    properties: Mapping | None = None,
) -> Version:
    """Add the non-key columns of `deltas` to the stored totals, and delete groups whose totals are all 0."""
    sum_fields = [field for field in deltas.schema if field.name not in keys]

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(column(field.name)).cast(field.dataType).alias(field.name)
            for field in sum_fields
        )
        return (
            df.groupBy(*map(quoted, keys))
            .agg(*sums)
            .where(~all_of(column(field.name) == 0 for field in sum_fields))
        )

    return reduce_into(table, deltas, keys, sum_by_key, properties)


def replace_by_key(
    table: VersionedTable,
    deletes: DataFrame,
    keys: Sequence[str],
    rows: DataFrame,
    properties: Mapping | None = None,
) -> Version:
    """Delete the existing rows whose key appears in `deletes` and insert `rows`, in a single commit."""
    changes_df = union_all(
        [rows, distinct_keys(deletes, keys).withColumn("_in_scope", F.lit(True))]
    )
    with rewriting(table, changes_df, keys) as rewrite:
        retained_df = anti_join(
            rewrite.rows, rewrite.batch.rows.where("_in_scope"), keys
        )
        result_df = union_all(
            [retained_df, rewrite.batch.rows.where("_in_scope IS NULL")]
        ).drop("_in_scope")
        return rewrite.publish(rewrite.stage(rewrite.arranged(result_df)), properties)


def find_new_records(
    table: VersionedTable, records: DataFrame, id_column: str, without_id: bool = True
) -> DataFrame:
    """Return deduplicated records whose ID is not in the table, plus all null-ID records if `without_id` is true.

    Only table IDs within the ID range of `records` are read, and only those present in `records` are shuffled.
    """
    records = _cast_to_table_schema(table, records)
    id_is_null = column(id_column).isNull()
    new_df = deduplicate_by_id(records.where(~id_is_null), id_column)
    if table.head().total_rows:
        existing_ids_df = filter_to_key_range(
            table.read().select(quoted(id_column)), records, id_column
        )
        existing_ids_df = semi_join(existing_ids_df, records, [id_column])
        new_df = new_df.join(existing_ids_df.distinct(), id_column, "left_anti").select(
            *map(quoted, records.columns)
        )
    return new_df.union(records.where(id_is_null)) if without_id else new_df


def merge_snapshot(
    table: VersionedTable,
    snapshot: DataFrame,
    dimension: DimensionSpec,
    properties: Mapping | None = None,
) -> Version:
    """Merge a full snapshot into an SCD2 table, closing and inserting rows atomically. Absent keys are unchanged."""
    if table.exists():
        new_versions_df = new_versions_from_snapshot(snapshot, table.read(), dimension)
    else:
        new_versions_df = build_scd2_history(snapshot, dimension).drop("version_no")
    with rewriting(table, new_versions_df, dimension.keys) as rewrite:
        new_versions_df = rewrite.batch.rows
        history_df = (
            apply_new_versions(rewrite.rows, new_versions_df, dimension.keys)
            if rewrite.parts
            else new_versions_df
        )
        return rewrite.publish(rewrite.stage(rewrite.arranged(history_df)), properties)


def _with_merge_metadata(df: DataFrame, version: int) -> DataFrame:
    metadata = {
        MERGE_VERSION: F.lit(version).cast("bigint"),
        MERGE_OUTCOME: F.col(OUTCOME),
    }
    previous = {name: F.col(name) for name in metadata if name in df.columns}
    is_changed = F.col(OUTCOME) != "kept"
    return df.withColumns(
        {
            name: F.when(is_changed, metadata[name]).otherwise(previous.get(name))
            for name in metadata
        }
    )


def _cast_to_table_schema(
    table: VersionedTable, rows: DataFrame, batch: DataFrame | None = None
) -> DataFrame:
    """Cast `rows` to the table's column types after schema evolution for `batch` (default: `rows`)."""
    evolved_schema = widen_type(
        table.head().columns, (rows if batch is None else batch).schema
    )
    types_by_name = {field.name.lower(): field.dataType for field in evolved_schema}
    return cast_to_schema(
        rows,
        StructType(
            [StructField(name, types_by_name[name.lower()]) for name in rows.columns]
        ),
    )
