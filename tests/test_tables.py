"""Tests for table versioning, schema evolution, restore, clone, compaction, clustering and retention."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tests.support import assert_rows_equal, frame, settings, collect_sorted_values
from tierhouse import (
    VersionedTable,
    clone,
    load_by_key,
    merge_into,
    optimize,
    restore,
    vacuum,
)
from tierhouse.errors import (
    ConcurrentWriteError,
    SchemaConflictError,
    VersionNotFoundError,
)
from tierhouse.settings import FOLDER_SCALE_BYTES
from tierhouse.tables.reports import diff_versions, skipping_report
from tierhouse.tables.schema import widen_type

START = datetime(2025, 1, 1)


def with_clock_at_day(table: VersionedTable, day: int) -> VersionedTable:
    return VersionedTable(table.spark, table.path, lambda: START + timedelta(day))


def ids(spark, *values):
    return frame(spark, "id bigint", [(value,) for value in values])


def get_data_files(table: VersionedTable, version: int | None = None) -> set[str]:
    return set(table.read(version).inputFiles())


@pytest.fixture
def three_days(spark, table) -> VersionedTable:
    for day in range(3):
        with_clock_at_day(table, day).append(ids(spark, day))
    return table


def test_time_travel_by_version_or_timestamp(three_days):
    assert collect_sorted_values(three_days.read(), "id") == [0, 1, 2]
    assert collect_sorted_values(three_days.read(version=0), "id") == [0]
    assert collect_sorted_values(
        three_days.read(timestamp="2025-01-02T00:00:00"), "id"
    ) == [0, 1]
    assert three_days.version(timestamp="2025-01-02T00:30:00+01:00").version == 0
    assert_rows_equal(
        three_days.history(2).select("version", "rows_added", "total_rows"),
        [(2, 1, 3), (1, 1, 2)],
    )
    for invalid_kwargs in (
        {"version": 3},
        {"version": -1},
        {"timestamp": START - timedelta.resolution},
    ):
        with pytest.raises(VersionNotFoundError):
            three_days.read(**invalid_kwargs)


def test_staged_rows_are_invisible_until_published_and_conflicting_write_fails(
    spark, table
):
    base_version = table.append(ids(spark, 1))
    slow_write = table.stage(ids(spark, 2))
    fast_write = table.stage(ids(spark, 3))
    assert collect_sorted_values(table.read(), "id") == [1]
    table.publish(fast_write, "append", base_version)
    with pytest.raises(ConcurrentWriteError):
        table.publish(slow_write, "append", base_version)
    assert collect_sorted_values(table.read(), "id") == [1, 3]


def test_empty_append_creates_version_with_schema(spark, table):
    assert table.append(ids(spark)).version == 0
    assert table.read().dtypes == [("id", "bigint")] and table.read().isEmpty()


@pytest.mark.parametrize(
    ("stored", "incoming", "widened"),
    [
        ("int", "bigint", "bigint"),
        ("bigint", "int", "bigint"),
        ("int", "double", "double"),
        ("decimal(10,2)", "bigint", "decimal(21,2)"),
        ("date", "timestamp_ntz", "timestamp_ntz"),
        ("string", "boolean", "string"),
        (
            "array<struct<a:int>>",
            "array<struct<b:date,A:bigint>>",
            "array<struct<a:bigint,b:date>>",
        ),
    ],
)
def test_type_widening_returns_common_type(spark, stored, incoming, widened):
    assert (
        widen_type(DataType.fromDDL(stored), DataType.fromDDL(incoming)).simpleString()
        == widened
    )


@pytest.mark.parametrize(
    ("stored", "incoming"), [("bigint", "double"), ("double", "decimal(18,2)")]
)
def test_type_widening_rejects_precision_loss(spark, stored, incoming):
    with pytest.raises(SchemaConflictError):
        widen_type(DataType.fromDDL(stored), DataType.fromDDL(incoming))


def test_existing_rows_are_read_with_evolved_schema(spark, table):
    table.append(
        frame(
            spark,
            "id int, day date, `a.b` struct<x:int>",
            [(1, date(2025, 1, 1), {"x": 5})],
        )
    )
    new_row = ({"y": "é"}, Decimal("2.5"), START + timedelta(hours=1), True)
    table.append(
        frame(
            spark,
            "`a.b` struct<y:string>, ID decimal(3,1), day timestamp_ntz, extra boolean",
            [new_row],
        )
    )
    assert table.read().columns == ["id", "day", "a.b", "extra"]
    assert_rows_equal(
        table.read(),
        [
            (Decimal(1), START, (5, None), None),
            (new_row[1], new_row[2], (None, "é"), True),
        ],
    )
    assert table.read(0).dtypes[0] == ("id", "int")


def test_append_rejects_incompatible_types(spark, table):
    table.append(ids(spark, 1))
    with pytest.raises(
        SchemaConflictError, match="id is stored as bigint but arrives as date"
    ):
        table.append(frame(spark, "id date", [(date(2025, 1, 1),)]))
    assert table.version().version == 0


def test_restore_creates_new_version_and_preserves_history(spark, three_days):
    assert restore(three_days, version=0).version == 3
    three_days.append(ids(spark, 9))
    assert collect_sorted_values(three_days.read(), "id") == [0, 9]
    restore(three_days, timestamp="2025-01-02T12:00:00")
    assert collect_sorted_values(three_days.read(), "id") == [0, 1]
    assert collect_sorted_values(three_days.read(2), "id") == [0, 1, 2]
    for invalid_kwargs in (
        {},
        {"version": 0, "timestamp": START},
        {"version": 17},
        {"timestamp": "2024-12-31"},
    ):
        with pytest.raises(ValueError):
            restore(three_days, **invalid_kwargs)


def test_clone_overwrites_target_and_is_independent_of_source(spark, env, table):
    table.append(ids(spark, 1, 1, None), properties={"progress": 7})
    target_table = env.table("bronze.copy")
    target_table.append(frame(spark, "other string", [("gone",)]))
    assert clone(table, target_table).properties == {}
    assert all("/bronze/copy/" in file for file in target_table.read().inputFiles())
    table.append(ids(spark, 2))
    target_table.append(ids(spark, 3))
    assert collect_sorted_values(table.read(), "id") == [None, 1, 1, 2]
    assert_rows_equal(target_table.read(), [(None,), (1,), (1,), (3,)])


def test_compaction_merges_small_files_and_skips_large_files(spark, table):
    table.append(spark.range(20_000, numPartitions=1))
    large_files = get_data_files(table)
    table.append(spark.range(-12, 0, numPartitions=6))
    compacted = optimize(table, file_bytes=20_000)
    assert (
        compacted.file_count,
        compacted.rows_added,
        compacted.details["rows_rewritten"],
    ) == (2, 0, 12)
    assert large_files < get_data_files(table)
    assert_rows_equal(table.read(), table.read(1))
    assert optimize(table, file_bytes=20_000).parts == compacted.parts
    assert table.only_grew(0, 3) and collect_sorted_values(
        table.read_appended(0, 3), "id"
    ) == list(range(-12, 0))


@pytest.mark.parametrize("layout", ["clustered", "merged by key"])
def test_compaction_preserves_table_layout(spark, table, layout):
    df = spark.range(8000, numPartitions=16).selectExpr(
        "xxhash64(id) AS id", "xxhash64(id, 1) AS other"
    )
    table.append(df)
    if layout == "clustered":
        optimize(table, ["id", "other"], min_files=16)
    else:
        with settings(spark, {FOLDER_SCALE_BYTES.key: 500}):
            merge_into(table, df.limit(1), ["id"])
    assert optimize(table, file_bytes=table.version().size // 4 + 1).file_count == 4
    assert (
        skipping_report(table, ["id"]).first().mean_files_read
        < {"clustered": 3, "merged by key": 1.01}[layout]
    )
    assert_rows_equal(table.read(), df)


def test_vacuum_expires_versions_superseded_before_retention_cutoff(spark, table):
    for day in (0, 1, 5):
        with_clock_at_day(table, day).replace(ids(spark, day))
    assert not vacuum(with_clock_at_day(table, 8)).expired
    vacuum_result = vacuum(table, now=START + timedelta(8, microseconds=1))
    assert (
        list(vacuum_result.expired) == [0]
        and vacuum_result.deleted == vacuum_result.released
    )
    assert not Path(vacuum_result.released[0]).exists()
    with pytest.raises(VersionNotFoundError):
        table.read(0)
    assert collect_sorted_values(table.read(1), "id") == [1]
    assert list(vacuum(with_clock_at_day(table, 900)).expired) == [1]
    assert collect_sorted_values(table.read(), "id") == [5]


def test_vacuum_keeps_files_referenced_by_restored_version(three_days):
    restore(with_clock_at_day(three_days, 3), version=0)
    assert len(vacuum(with_clock_at_day(three_days, 30)).released) == 2
    assert collect_sorted_values(three_days.read(), "id") == [0]


def test_vacuum_deletes_each_replaced_directory_once(spark, table):
    with settings(spark, {FOLDER_SCALE_BYTES.key: 100}):
        load_by_key(table, spark.range(40, numPartitions=4), ["id"])
    for key in (3, 33):
        (replaced_part,) = set(table.version().parts) - set(
            merge_into(table, ids(spark, key), ["id"]).parts
        )
        assert vacuum(table, retain_hours=0).deleted == [
            table.data_path(replaced_part.folder)
        ]
    assert collect_sorted_values(table.read(), "id") == list(range(40))


def test_vacuum_releases_but_does_not_delete_files_from_another_run(spark, table):
    table.replace(ids(spark, 1))
    table.replace(ids(spark, 2))
    vacuum_result = vacuum(
        VersionedTable(spark.newSession(), table.path), retain_hours=0
    )
    assert vacuum_result.deleted == [] and Path(vacuum_result.released[0]).exists()


def test_vacuum_releases_orphaned_staged_files_after_retention_period(spark, table):
    table.append(ids(spark, 1))
    orphan_dir = table.data_path(table.stage(ids(spark, 2)).parts[0].folder)
    assert vacuum(table).released == []
    assert vacuum(table, now=table.clock() + timedelta(8)).released == [orphan_dir]
    assert collect_sorted_values(table.read(), "id") == [1]


def test_diff_versions_counts_duplicates_and_skips_unchanged_data(spark, table):
    table.append(ids(spark, 1, 2, 2, None))
    table.replace(ids(spark, 1, 3, None, None, None))
    assert_rows_equal(
        diff_versions(table, 0, 1),
        [(2, "removed", 2), (3, "added", 1), (None, "added", 2)],
    )
    table.append(ids(spark, 4))
    assert set(diff_versions(table, 1, 2).inputFiles()).isdisjoint(
        table.read(1).inputFiles()
    )


def test_diff_versions_compares_maps_and_variants_as_strings(spark, table):
    for value in (1, 2):
        table.replace(
            spark.sql(f"SELECT map('a', 1) AS tags, parse_json('{value}') AS value")
        )
    assert_rows_equal(
        diff_versions(table, 0, 1),
        [('{"a":1}', "1", "removed", 1), ('{"a":1}', "2", "added", 1)],
    )


def test_clustering_with_more_files_than_tasks_enables_data_skipping_on_both_columns(
    spark, table
):
    df = spark.range(6400).selectExpr("id % 80 AS day", "string(id DIV 80) AS code")
    table.append(df)
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert 64 <= optimize(table, ["day", "code"], min_files=64).file_count <= 68
    assert (
        max(
            collect_sorted_values(
                skipping_report(table, ["day", "code"]), "mean_files_read"
            )
        )
        < 20
    )
    assert_rows_equal(table.read(), df)


@pytest.mark.parametrize("numbers", [(), (None,), (1, 1)])
def test_clustering_handles_empty_and_tiny_tables(spark, table, numbers):
    table.append(ids(spark, *numbers))
    optimize(table, ["id"])
    assert collect_sorted_values(table.read(), "id") == list(numbers)


def test_clustering_on_one_column_sorts_by_it(spark, table):
    table.append(spark.range(4000).selectExpr("xxhash64(id) AS Code"))
    assert optimize(table, ["code"], min_files=20).file_count == 20
    assert skipping_report(table, ["code"]).first().max_files_read == 1


def test_clustering_rejects_unknown_column(spark, table):
    table.append(ids(spark, 1))
    with pytest.raises(ValueError, match="no column day"):
        optimize(table, ["day"])


def test_skipping_report_matches_brute_force_point_lookups(spark, table):
    table.append(
        spark.range(90, numPartitions=5).selectExpr(
            "id DIV 7 AS day", "nullif(string(id % 23), '4') AS code"
        )
    )
    rows = table.read(
        file=F.col("_metadata.file_path"), size=F.col("_metadata.file_size")
    ).collect()
    expected = []
    for column in ("day", "code"):
        non_null_rows = [row for row in rows if row[column] is not None]
        files = {}
        for row in non_null_rows:
            files.setdefault((row.file, row.size), []).append(row[column])
        scans = [
            [
                size
                for (_, size), values in files.items()
                if min(values) <= row[column] <= max(values)
            ]
            for row in non_null_rows
        ]
        expected.append(
            (
                column,
                sum(map(len, scans)) / len(scans),
                max(map(len, scans)),
                sum(map(sum, scans)) / len(scans),
            )
        )
    report_df = skipping_report(table, ["day", "code"])
    assert_rows_equal(
        report_df.select(
            "column_name", "mean_files_read", "max_files_read", "mean_bytes_read"
        ),
        expected,
    )


def test_backlog_is_published_as_one_version_per_period(spark, table):
    df = frame(
        spark, "id int, period string", [(1, "b/=c"), (2, "a"), (3, None), (4, "a")]
    )
    for staged in table.stage_each(df, F.col("period")):
        table.publish(staged, "append")
    assert [
        collect_sorted_values(table.read(version), "id") for version in range(3)
    ] == [[3], [2, 3, 4], [1, 2, 3, 4]]
