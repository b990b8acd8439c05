"""Test bronze loads driven by the control table: ingestion metadata, watermarks, failures and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, collect_sorted_values
from tierhouse import BronzeLoader, VersionedTable
from tierhouse.errors import (
    LoadStopped,
    SchemaConflictError,
    UnknownSource,
    SourceReadError,
)
from tierhouse.layers.bronze import INTERRUPTED_MESSAGE
from tierhouse.operators.cleanse import cast_to_declared_schema
from tierhouse.operators.dedup import get_latest_load

FIRST_RUN = datetime(2025, 1, 10, 6)
SECOND_RUN = datetime(2025, 1, 20, 6)


@pytest.fixture
def orders(env, landing):
    landing.put("orders/1.csv", "id,day", "1,2025-01-05", "2,")
    env.control.register(**landing.config("orders", watermark_column="day"))
    return env.table("bronze.orders")


@pytest.fixture
def one_broken_source(env, landing):
    for name in "cab":
        env.control.register(**landing.config(name))
    env.control.register(**landing.config("idle", is_active=False))
    landing.put("a/1.csv", "id", "1", "2")
    landing.put("c/1.csv", "id", "3")


def summarize_load_results(results) -> list[tuple]:
    return [(result.source_id, result.status, result.row_count) for result in results]


def test_load_adds_metadata_advances_watermark_and_is_audited(env, orders):
    assert BronzeLoader(env.at(FIRST_RUN)).run_source("orders").row_count == 2
    ((source_file, *metadata),) = orders.read().drop("id", "day").distinct().collect()
    assert source_file.endswith("/orders/1.csv") and metadata == [
        FIRST_RUN,
        "orders",
        "incremental",
    ]
    source = env.control.source("orders")
    assert source.last_loaded_at == source.updated_at == FIRST_RUN
    assert_rows_equal(
        env.audit.read().select("layer", "status", "rows_processed"),
        [("bronze", "success", 2)],
    )


@pytest.mark.parametrize(
    ("watermark", "loaded"), [("load_time", [1, 2, 5]), ("data", [1, 2, 4, 5])]
)
def test_incremental_load_filters_by_watermark_and_backfill_adds_late_rows(
    env, landing, orders, watermark, loaded
):
    BronzeLoader(env.at(FIRST_RUN), watermark=watermark).run_source("orders")
    landing.put(
        "orders/2.csv",
        "id,day",
        "3,2025-01-05",
        "3,2025-01-05",
        "4,2025-01-10",
        "5,2025-01-11",
    )
    BronzeLoader(env.at(SECOND_RUN), watermark=watermark).run_source("orders")
    assert collect_sorted_values(orders.read(), "id") == loaded

    source_before_backfill = env.control.source("orders")
    assert [BronzeLoader(env).backfill("orders", "id").row_count for _ in range(2)] == [
        5 - len(loaded),
        0,
    ]
    assert collect_sorted_values(orders.read(), "id") == [1, 2, 3, 4, 5]
    assert env.control.source("orders") == source_before_backfill


def test_full_loads_append_and_record_schema_evolution(env, landing):
    env.control.register(**landing.config("vendors"))
    for lines in (["id", "1", "2"], ["id,name", "3000000000,a"]):
        landing.put("vendors/all.csv", *lines)
        BronzeLoader(env).run_source("vendors")
    assert collect_sorted_values(env.read("bronze.vendors"), "id") == [
        1,
        2,
        3_000_000_000,
    ]
    assert collect_sorted_values(
        get_latest_load(env.read("bronze.vendors")), "name"
    ) == ["a"]
    registry_df = (
        env.schemas.current()
        .where("column_name IN ('id', 'name')")
        .drop("target_table", "ordinal")
    )
    assert_rows_equal(registry_df, [("id", "bigint", 0), ("name", "string", 1)])


@pytest.mark.parametrize(
    ("lines", "error"),
    [
        (["id,day", "2025-03-01,2025-02-01"], SchemaConflictError),
        (["id", "7"], SourceReadError),
    ],
)
def test_failed_load_writes_nothing_and_preserves_watermark(
    env, landing, orders, lines, error
):
    BronzeLoader(env.at(FIRST_RUN)).run_source("orders")
    landing.put("orders/1.csv", *lines)
    with pytest.raises(error) as exc_info:
        BronzeLoader(env.at(SECOND_RUN)).run_source("orders")
    assert (
        orders.version().version == 0
        and env.control.source("orders").last_loaded_at == FIRST_RUN
    )
    assert_rows_equal(
        env.audit.read().select("status", "error_message"),
        [("success", None), ("failed", str(exc_info.value))],
    )


def test_unknown_source_raises(env):
    with pytest.raises(UnknownSource):
        BronzeLoader(env).run_source("x' OR '1' = '1")


def test_load_interrupted_before_watermark_update_is_not_reingested(
    env, landing, orders
):
    interrupted_load = BronzeLoader(env.at(FIRST_RUN)).write(
        env.control.source("orders")
    )
    assert env.control.source("orders").last_loaded_at is None
    landing.put("orders/2.csv", "id,day", "3,2025-01-15")
    assert BronzeLoader(env.at(SECOND_RUN)).run_source("orders").row_count == 1
    assert collect_sorted_values(orders.read(), "id") == [1, 2, 3]
    failed_runs_df = (
        env.audit.read()
        .where("status != 'success'")
        .select("run_id", "error_message", "rows_processed")
    )
    assert_rows_equal(
        failed_runs_df, [(interrupted_load.run.run_id, INTERRUPTED_MESSAGE, 2)]
    )


def test_clearing_watermark_reloads_all_rows(env, orders):
    BronzeLoader(env).run_source("orders")
    env.control.set_watermark("orders", None)
    assert BronzeLoader(env).run_source("orders").row_count == 2


@pytest.mark.usefixtures("one_broken_source")
def test_first_failure_aborts_job_without_loading_remaining_sources(env):
    with pytest.raises(LoadStopped) as exc_info:
        BronzeLoader(env).run_all()
    assert summarize_load_results(exc_info.value.results) == [
        ("a", "success", 2),
        ("b", "failed", None),
        ("c", "not_run", None),
    ]
    assert [name for name in env.table_names() if name.startswith("bronze.")] == [
        "bronze.a"
    ]
    assert not Path(env.table("bronze.c").path).exists()
    assert_rows_equal(
        env.audit.read().select("source_id", "status"),
        [("a", "success"), ("b", "failed")],
    )
    assert collect_sorted_values(
        env.control.read().where("last_loaded_at IS NOT NULL"), "source_id"
    ) == ["a"]


@pytest.mark.usefixtures("one_broken_source")
def test_resumed_job_loads_each_source_exactly_once(env, landing):
    loader = BronzeLoader(env)
    initial_results = loader.run_all(fail_fast=False, job_id="night", stop_after=2)
    assert summarize_load_results(initial_results) == [
        ("a", "success", 2),
        ("b", "failed", None),
        ("c", "not_run", None),
    ]
    loader.write(env.control.source("c"), "night")
    landing.put("b/1.csv", "id", "9")
    resumed_results = loader.run_all(fail_fast=False, job_id="night")
    assert summarize_load_results(resumed_results) == [
        ("a", "skipped", 2),
        ("b", "success", 1),
        ("c", "success", 1),
    ]
    assert [env.table(f"bronze.{name}").version().total_rows for name in "abc"] == [
        2,
        1,
        1,
    ]
    assert collect_sorted_values(
        env.audit.runs_of("night").where("status = 'success'"), "source_id"
    ) == ["a", "b", "c"]


@pytest.mark.parametrize("fail_fast", [True, False])
def test_sources_can_share_target_table(env, landing, fail_fast):
    for name in ("east", "west"):
        landing.put(f"{name}/1.json", f'{{"{name}": 1}}')
        env.control.register(
            **landing.config(name, "json", target_table="bronze.sales")
        )
    BronzeLoader(env).run_all(fail_fast)
    assert_rows_equal(
        env.read("bronze.sales").select("_source_id", "east", "west"),
        [("east", 1, None), ("west", None, 1)],
    )


def test_infers_types_of_null_or_empty_json_values_from_later_load(env, landing):
    env.control.register(**landing.config("orders", "json"))
    for line in (
        '{"to": null, "lines": [], "by": {"id": null}}',
        '{"to": {"a": 1}, "lines": [2], "by": {"id": 3}}',
    ):
        landing.put("orders/all.json", line)
        BronzeLoader(env).run_source("orders")
    assert_rows_equal(
        env.read("bronze.orders").select("to", "lines", "by"),
        [(None, [], (None,)), ((1,), [2], (3,))],
    )


def test_later_load_can_add_keys_to_empty_json_object(env, landing):
    env.control.register(**landing.config("orders", "json"))
    for line in ('{"to": {}}', '{"to": {"a": 1}}'):
        landing.put("orders/all.json", line)
        BronzeLoader(env).run_source("orders")
    assert_rows_equal(
        env.read("bronze.orders").selectExpr("to_json(`to`)"), [("{}",), ('{"a":1}',)]
    )


@pytest.mark.parametrize("fail_fast", [True, False])
def test_source_is_audited_before_write_and_uses_schema_from_previous_source(
    env, landing, monkeypatch, fail_fast
):
    def stage_with_audit_check(table, *args, **kwargs):
        assert (
            "bronze" not in table.path
            or collect_sorted_values(env.audit.read(), "status")[0] == "running"
        )
        return original_stage(table, *args, **kwargs)

    original_stage = VersionedTable.stage
    monkeypatch.setattr(VersionedTable, "stage", stage_with_audit_check)
    for name, code in (("east", "A1"), ("west", "7.10")):
        landing.put(f"{name}/1.csv", "code", code)
        env.control.register(**landing.config(name, target_table="bronze.sales"))
    BronzeLoader(env).run_all(fail_fast)
    assert collect_sorted_values(env.read("bronze.sales"), "code") == ["7.10", "A1"]


@pytest.mark.parametrize("loads", [[[0, 1, 2]], [[0], [1], [2]], [[2], [1], [0]]])
def test_values_are_preserved_regardless_of_load_batching(env, landing, loads):
    lines = [f"{2**53 + 1},2,7", "1.5,n/a,T1", "3,0.10,007"]
    env.control.register(**landing.config("charges"))
    for line_indices in loads:
        landing.put(
            "charges/all.csv",
            "batch_ref,fee,terminal",
            *(lines[index] for index in line_indices),
        )
        BronzeLoader(env).run_source("charges")
    typed_df = cast_to_declared_schema(
        env.read("bronze.charges"), "batch_ref bigint, fee double, terminal string"
    )
    assert_rows_equal(
        typed_df, [(2**53 + 1, 2.0, "7"), (None, None, "T1"), (3, 0.1, "007")]
    )
    assert env.checks.read().where("check_name = 'rescued'").isEmpty() == (
        len(loads) == 1
    )


@pytest.mark.parametrize("watermark", ["load_time", "data"])
def test_late_files_in_current_month_partition_are_loaded_exactly_once(
    env, landing, watermark
):
    env.control.register(**landing.config("claims", watermark_column="month"))
    row_counts = []
    for day_offset, files in (
        (10, ["01-01/1"]),
        (20, ["01-01/2"]),
        (25, []),
        (40, ["01-01/3", "02-01/4"]),
        (45, []),
    ):
        for file in files:
            landing.put(f"claims/month=2025-{file}.csv", "id", file[-1])
        loader = BronzeLoader(
            env.at(datetime(2025, 1, 1) + timedelta(day_offset)), watermark=watermark
        )
        row_counts.append(loader.run_source("claims").row_count)
    assert row_counts == [1, 1, 0, 2, 0] and collect_sorted_values(
        env.read("bronze.claims"), "id"
    ) == [1, 2, 3, 4]
