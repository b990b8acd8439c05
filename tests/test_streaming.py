"""Tests that streams ingest each file exactly once, with output independent of batching, arrival order and restarts."""

from __future__ import annotations

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame, settings, collect_sorted_values
from tierhouse import SourceReader
from tierhouse.control.sources import Source
from tierhouse.operators.history import DimensionSpec
from tierhouse.quality.rules import MinRows, NotNull
from tierhouse.settings import FILES_PER_STEP
from tierhouse.streaming import followers
from tierhouse.streaming.intake import TableSink, FileStream
from tierhouse.streaming.volumes import daily_arrivals, daily_counts_sink
from tierhouse.streaming.watcher import ingest_new_files


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 1, day, hour, minute)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a factory that writes rows as input files and creates a FileStream that resumes from persisted state only."""

    def create_stream(
        schema: str, rows: list[tuple], transform=lambda df: df
    ) -> FileStream:
        if rows:
            frame(spark, schema, rows).write.parquet(
                str(tmp_path / "arrivals"), "append"
            )
        stream_dirs = str(tmp_path / "arrivals"), str(tmp_path / "intake")
        return FileStream(
            spark,
            *stream_dirs,
            lambda files: transform(spark.read.schema(schema).parquet(*files)),
        )

    return create_stream


@pytest.mark.parametrize("schemas", [{}, {"orders": "id int"}])
def test_ingests_each_file_once_regardless_of_modification_time(
    spark, env, landing, schemas
):
    source = Source(**landing.config("orders"))
    reader = SourceReader(spark, schemas=schemas)
    landing.put("orders/1.csv", "id", "1", "1")
    row_counts = [ingest_new_files(env, source, reader).row_count for _ in range(2)]
    landing.put("orders/2.csv", "id", "2")
    os.utime(landing.folder / "orders/2.csv", (1e9, 1e9))
    row_counts.append(ingest_new_files(env, source, reader).row_count)
    assert row_counts == [2, 0, 1] and collect_sorted_values(
        env.read("bronze.orders"), "id"
    ) == [1, 1, 2]
    assert (
        env.read("bronze.orders")
        .select("_source_file", "_ingested_at")
        .dropna()
        .distinct()
        .count()
        == 2
    )


def test_ingestion_deduplicates_by_id_column(env, landing):
    source = Source(**landing.config("orders", "json"))
    for day, ids in enumerate(([1, 1, 2], [3], [1, 4])):
        landing.put(
            f"orders/day={day}/a.json", *(f'{{"id": {order_id}}}' for order_id in ids)
        )
        ingest_new_files(env, source, id_column="id")
    assert_rows_equal(
        env.read("bronze.orders").select("id", "day"), [(1, 0), (2, 0), (3, 1), (4, 2)]
    )


def test_ingestion_handles_reordered_added_and_widened_columns(env, landing):
    source = Source(**landing.config("orders"))
    for index, lines in enumerate(
        (["id,name", "1,a"], ["name,extra,id", "b,true,3000000000"])
    ):
        landing.put(f"orders/{index} [new] 100%+é.csv", *lines)
        ingest_new_files(env, source)
    assert_rows_equal(
        env.read("bronze.orders").select("id", "name", "extra"),
        [(1, "a", None), (3_000_000_000, "b", True)],
    )


@pytest.mark.parametrize(("files_per_step", "versions"), [(100, 1), (2, 2), (3, 1)])
def test_backlog_is_ingested_in_batches_and_stored_only_once(
    spark, env, landing, files_per_step, versions
):
    for index in range(3):
        landing.put(f"orders/{index}.csv", "id", str(index))
    with settings(spark, {FILES_PER_STEP.key: files_per_step}):
        assert [
            ingest_new_files(env, Source(**landing.config("orders"))).row_count
            for _ in range(2)
        ] == [3, 0]
    table = env.table("bronze.orders")
    assert (
        collect_sorted_values(table.read(), "id") == [0, 1, 2]
        and len(table.readable_versions()) == versions
    )
    assert not list(Path(table.path, "intake").rglob("*.parquet"))


def test_interruption_between_sinks_does_not_skip_or_duplicate_batch(env, arrive):
    def interrupt(*_) -> None:
        raise KeyboardInterrupt

    results_table = env.table("audit.verdicts")
    copy_table = env.table("bronze.copy")
    results_sink = followers.check_results_sink(
        results_table,
        {"day": F.col("day")},
        {"rows": MinRows(2), "nulls": NotNull("id")},
    )
    with pytest.raises(KeyboardInterrupt):
        arrive("day int, id int", [(1, 1), (2, None)]).run(
            [results_sink, TableSink(copy_table, interrupt)]
        )
    arrive("day int, id int", [(1, 2), (2, 3)]).land()
    arrive("day int, id int", []).run([results_sink, followers.append_sink(copy_table)])
    assert_rows_equal(results_table.read(), [(1, 2, 0, True), (2, 2, 1, False)])
    assert collect_sorted_values(copy_table.read(), "id") == [None, 1, 2, 3]


def test_scd2_splits_versions_on_late_change_and_merges_them_on_correction(env, arrive):
    history_table = env.table("silver.history")
    schema = "record_id int, id int, at int, terms int"
    sinks = followers.scd2_sinks(
        env.table("silver.changes"),
        history_table,
        DimensionSpec(["id"], "at", ["terms"]),
    )
    steps = [
        ([(1, 7, 10, 30), (2, 7, 30, 30), (3, None, 10, 1)], [(10, 30, None)]),
        (
            [(4, 7, 20, None), (5, 7, None, 1)],
            [(10, 30, 20), (20, None, 30), (30, 30, None)],
        ),
        ([(6, 7, 20, 30), (4, 7, 20, None)], [(10, 30, None)]),
    ]
    for batch, expected in steps:
        arrive(schema, batch).run(sinks)
        assert_rows_equal(
            history_table.read().select("valid_from", "terms", "valid_to"), expected
        )


def test_later_log_entry_updates_or_retracts_alert(env, arrive):
    schema = "log_id int, run_id string, status string, start_time timestamp_ntz, end_time timestamp_ntz"
    alerts_table = env.table("audit.alerts")
    sinks = followers.alert_sinks(env.table("audit.runs"), alerts_table)
    first_batch = [
        (1, "a", "running", at(1), None),
        (4, "b", "success", None, at(1, 0, 9)),
    ]
    second_batch = [
        (2, "a", "success", None, at(1, 0, 8)),
        (3, "b", "running", at(1), None),
    ]
    for batch, expected in (
        (first_batch, [("a", "unfinished"), ("b", "bad_times")]),
        (second_batch, [("b", "slow")]),
    ):
        arrive(
            schema,
            batch,
            lambda df: df.selectExpr("*", "'s' AS source_id", "'gold' AS layer"),
        ).run(sinks)
        assert_rows_equal(alerts_table.read().select("run_id", "alert"), expected)


def test_daily_counts_include_late_rows_and_report_empty_and_non_final_days(
    env, arrive
):
    counts_table = env.table("audit.arrivals")
    for rows in ([(None, at(1)), ("b", at(3, 5))], [(None, at(1, 23))]):
        arrive("company string, landed_at timestamp_ntz", rows).run(
            [daily_counts_sink(counts_table, ["company"])]
        )
    expected = {
        None: [(2, True), (0, False), (0, False)],
        "b": [(0, True), (0, False), (1, False)],
    }
    assert_rows_equal(
        daily_arrivals(counts_table.read(), ["company"]).select(
            "company", "landed_on", "row_count", "is_final"
        ),
        [
            (company, date(2025, 1, day), *stats)
            for company, days in expected.items()
            for day, stats in enumerate(days, 1)
        ],
    )
