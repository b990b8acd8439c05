"""Tests for merges and upserts on single-partition and multi-partition tables."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from tests.support import assert_rows_equal, frame, settings
from tierhouse import load_by_key, merge_into
from tierhouse.errors import MergeConflictError, VersionNotFoundError
from tierhouse.operators.history import DimensionSpec, build_scd2_history
from tierhouse.settings import FOLDER_SCALE_BYTES, MIN_SLICE_ROWS
from tierhouse.tables.writes import (
    add_to_totals,
    last_merge_outcomes,
    merge_snapshot,
    find_new_records,
    upsert_latest,
)

MULTI_PARTITION_CONF = {FOLDER_SCALE_BYTES.key: 200}
MERGE_SCENARIOS = {
    "one folder": {},
    "many folders": MULTI_PARTITION_CONF,
    "hot key": {**MULTI_PARTITION_CONF, MIN_SLICE_ROWS.key: 1},
}
SCHEMA = "id int, name string, score int"


@pytest.fixture(params=MERGE_SCENARIOS)
def each_method(request, spark):
    with settings(spark, MERGE_SCENARIOS[request.param]):
        yield


@pytest.mark.usefixtures("each_method")
def test_composite_key_merge_matches_reference_implementation(spark, table):
    rng = random.Random(1)
    schema = "id int, line string, value int"
    keys = [(row_id, line) for row_id in (None, *range(15)) for line in (None, "", "a")]
    expected = [(*key, 0) for key in rng.choices(keys, k=40)] + [(99, "hot", 0)] * 20
    table.append(frame(spark, schema, expected).repartition(4))
    for value in (None, 2):
        batch = [(*key, value) for key in rng.sample(keys, 8)] + [
            (None, "a", value),
            (99, "hot", value),
        ]
        updates = {row[:2]: row for row in batch if None not in row[:2]}
        matched_keys = updates.keys() & {row[:2] for row in expected}
        expected = [updates.get(row[:2], row) for row in expected] + [
            row for row in batch if row[:2] not in matched_keys
        ]
        assert merge_into(
            table, frame(spark, schema, batch), ["id", "line"]
        ).total_rows == len(expected)
    assert_rows_equal(table.read(), expected)


@pytest.mark.usefixtures("each_method")
@pytest.mark.parametrize(
    ("columns", "updated"), [(["score"], (1, "old", None)), ([], (1, "new", None))]
)
def test_update_columns_limit_updates_but_not_inserts(spark, table, columns, updated):
    table.append(frame(spark, SCHEMA, [(1, "old", 1), (2, "old", 2)]))
    version = merge_into(
        table,
        frame(spark, SCHEMA, [(1, "new", None), (3, "new", 3)]),
        ["id"],
        columns,
        track=True,
    )
    assert_rows_equal(
        last_merge_outcomes(table),
        [(*updated, "updated"), (2, "old", 2, "kept"), (3, "new", 3, "inserted")],
    )
    assert (version.details["updated"], version.details["inserted"]) == (1, 1)


@pytest.mark.usefixtures("each_method")
def test_duplicate_source_keys_insert_when_unmatched_and_conflict_when_matched(
    spark, table
):
    table.append(frame(spark, SCHEMA, [(1, "a", 1)]))
    duplicates_df = frame(spark, SCHEMA, [(2, "b", 2)] * 2)
    commit = merge_into(table, duplicates_df, ["id"])
    with pytest.raises(MergeConflictError):
        merge_into(table, duplicates_df, ["id"])
    assert table.version().version == commit.version
    assert_rows_equal(table.read(), [(1, "a", 1), (2, "b", 2), (2, "b", 2)])


def test_merge_requires_existing_table_and_valid_key_and_update_columns(spark, table):
    batch_df = frame(spark, SCHEMA)
    with pytest.raises(VersionNotFoundError):
        merge_into(table, batch_df, ["id"])
    table.create(batch_df.schema)
    for keys, update_columns in (([], None), (["code"], None), (["id"], ["rank"])):
        with pytest.raises(ValueError):
            merge_into(table, batch_df, keys, update_columns)


@pytest.mark.usefixtures("each_method")
def test_merge_supports_added_widened_and_missing_columns(spark, table):
    table.append(frame(spark, SCHEMA, [(1, "a", 1), (2, "b", 2)]))
    merge_into(
        table,
        frame(
            spark, "id bigint, score double, `x.y` int", [(1, 0.5, 7), (2**40, 1.5, 8)]
        ),
        ["id"],
    )
    assert_rows_equal(
        table.read(), [(1, "a", 0.5, 7), (2, "b", 2.0, None), (2**40, None, 1.5, 8)]
    )


@pytest.mark.parametrize("newest_wins", [False, True])
def test_key_range_upsert_rewrites_only_affected_partitions_after_initial_load_and_large_batch(
    spark, table, newest_wins
):
    def upsert(start: int, end: int, value: int) -> int:
        batch_df = (
            spark.range(start, end).selectExpr("id", f"{value} AS value").repartition(2)
        )
        if newest_wins:
            return upsert_latest(table, batch_df, ["ID"], "value").details[
                "rows_rewritten"
            ]
        return (merge_into if table.exists() else load_by_key)(
            table, batch_df, ["ID"]
        ).details["rows_rewritten"]

    with settings(spark, {FOLDER_SCALE_BYTES.key: 500}):
        rows_rewritten = [
            upsert(*batch)
            for batch in [
                (0, 20_000, 0),
                (900, 1000, 1),
                (0, 15_000, 2),
                (900, 1000, 3),
            ]
        ]
        assert upsert(30_000, 30_001, 4) == 0
    assert (
        100 <= rows_rewritten[1] < 5000
        and rows_rewritten[2] >= 15_000
        and 100 <= rows_rewritten[3] < 5000
    )
    assert_rows_equal(
        table.read().groupBy("value").count(),
        [(0, 5000), (2, 14_900), (3, 100), (4, 1)],
    )
    assert (
        table.read().columns == ["id", "value"] and table.version().total_rows == 20_001
    )


@pytest.mark.parametrize("key", ["NULL", "7"])
def test_hot_or_null_key_is_split_across_partitions(spark, table, key):
    with settings(spark, {FOLDER_SCALE_BYTES.key: 1000}):
        version = load_by_key(
            table,
            spark.range(12_000).selectExpr(f"if(id % 2 = 0, {key}, id) AS key", "id"),
            ["key"],
        )
    assert max(part.row_count for part in version.parts) < 3000


@pytest.mark.usefixtures("each_method")
def test_upsert_keeps_latest_record_regardless_of_arrival_order(spark, table):
    upsert_latest(
        table,
        frame(spark, SCHEMA, [(1, "new", 5), (2, "old", 1), (None, "no key", 9)]),
        ["id"],
        "score",
    )
    upsert_latest(
        table,
        frame(spark, SCHEMA, [(1, "old", 4), (2, None, 2), (2, None, 2)]),
        ["id"],
        "score",
    )
    upsert_latest(table, frame(spark, SCHEMA), ["id"], "score")
    assert_rows_equal(table.read(), [(1, "new", 5), (2, None, 2)])


@pytest.mark.usefixtures("each_method")
def test_add_to_totals_groups_null_keys_and_drops_zero_totals(spark, table):
    for deltas in ([("a", 2), (None, 1), ("b", 1)], [("a", -2), (None, 1)]):
        add_to_totals(table, frame(spark, "code string, n bigint", deltas), ["code"])
    assert_rows_equal(table.read(), [(None, 2), ("b", 1)])


@pytest.mark.usefixtures("each_method")
def test_find_new_records_deduplicates_and_keeps_all_null_ids(spark, table):
    table.append(frame(spark, SCHEMA, [(1, "a", 1), (9, "z", 9)]))
    new_rows = [(2, "b", 2), (None, "c", 3), (None, "d", 4)]
    assert_rows_equal(
        find_new_records(
            table, frame(spark, SCHEMA, [(1, "a", 1), (2, "b", 2), *new_rows]), "id"
        ),
        new_rows,
    )


def test_incremental_snapshot_merge_matches_full_scd2_build_and_is_idempotent(
    spark, table
):
    schema = "id int, at timestamp_ntz, terms int, record_id int"
    spec = DimensionSpec(["id"], "at", ["terms"])
    monthly_rows = [
        [(1, 30), (2, None), (None, 1)],
        [(1, 30), (1, 60), (3, 10)],
        [(1, 30), (2, None), (3, None)],
    ]
    snapshots = [
        [
            (key, datetime(2025, month, 1), terms, record_id)
            for record_id, (key, terms) in enumerate(rows)
        ]
        for month, rows in enumerate(monthly_rows, 1)
    ]
    for rows in (*snapshots, snapshots[1]):
        merge_snapshot(table, frame(spark, schema, rows), spec)
    assert_rows_equal(
        table.read(),
        build_scd2_history(frame(spark, schema, sum(snapshots, [])), spec).drop(
            "version_no"
        ),
    )
    assert_rows_equal(table.read().groupBy("id").count(), [(1, 3), (2, 1), (3, 2)])
