"""Test the control and audit tables and the environment that contains them."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from tests.support import assert_rows_equal, frame, collect_sorted_values
from tierhouse import Environment, clone, restore
from tierhouse.control.sources import CONTROL_COLUMNS, REQUIRED_FIELDS
from tierhouse.errors import IncompleteRegistration, VersionNotFoundError
from tierhouse.plans.feeds import FEEDS
from tierhouse.session import run_in_parallel, create_small_dataframe

NOW = datetime(2025, 3, 1, 6)


def test_setup_is_idempotent_and_environments_are_isolated(env, landing):
    dev_env = replace(env, name="dev")
    with pytest.raises(VersionNotFoundError, match="set up"):
        dev_env.control.register(**landing.config("a"))
    dev_env.set_up().control.register(**landing.config("a"))
    assert collect_sorted_values(dev_env.set_up().control.read(), "source_id") == ["a"]
    assert (
        env.control.read().isEmpty()
        and tuple(env.control.read().columns) == CONTROL_COLUMNS
    )


def test_registration_applies_defaults(env, landing):
    env.at(NOW).control.register(**landing.config("a"))
    source = env.control.source("a")
    assert (
        source.header,
        source.is_active,
        source.created_at,
        source.last_loaded_at,
    ) == (True, True, NOW, None)


@pytest.mark.parametrize("missing", REQUIRED_FIELDS)
def test_registration_rejects_missing_required_field(env, landing, missing):
    with pytest.raises(
        IncompleteRegistration, match=f"Missing required field: {missing}"
    ):
        env.control.register(**{**landing.config("a"), missing: None})


@pytest.mark.parametrize("wrong", [{"delimeter": ";"}, {"header": "no"}])
def test_registration_rejects_unknown_field_or_invalid_type(env, landing, wrong):
    with pytest.raises(ValueError):
        env.control.register(**landing.config("a", **wrong))


@pytest.mark.parametrize("consolidating", [False, True])
def test_changes_apply_in_order_with_or_without_consolidation(
    env, landing, consolidating
):
    control = env.at(NOW).control
    control.deactivate("early")
    for name in ("early", "marked", "again"):
        control.register(**landing.config(name))
    control.deactivate("again")
    control.update_watermark("again")
    control.deactivate("marked")
    if consolidating:
        env.consolidate()
    control.update_watermark("marked")
    control.update_watermark("unknown")
    control.register(**landing.config("again"))
    expected = [("early", True, None), ("marked", False, NOW), ("again", True, None)]
    assert_rows_equal(
        control.read().select("source_id", "is_active", "last_loaded_at"), expected
    )
    assert [source.source_id for source in control.active_sources()] == [
        "again",
        "early",
    ]


def test_audit_records_running_status_then_row_count_or_error(env):
    with env.audit.run("a", "gold") as run:
        assert collect_sorted_values(env.audit.read(), "status") == ["running"]
        env.consolidate()
        run.rows_processed = 5
    with pytest.raises(RuntimeError), env.audit.run("b", "silver"):
        raise RuntimeError("first line\nsecond line")
    runs_df = env.audit.read().selectExpr(
        "status", "rows_processed", "error_message", "start_time <= end_time"
    )
    assert_rows_equal(
        runs_df,
        [("success", 5, None, True), ("failed", None, "first line\nsecond line", True)],
    )


def test_concurrent_audit_writes_preserve_all_runs(spark, env):
    def record_run(index: int) -> None:
        worker_env = replace(env)
        with worker_env.audit.run(str(index), "bronze"):
            if index % 20 == 10:
                worker_env.consolidate()

    run_in_parallel(spark, record_run, range(60))
    assert_rows_equal(
        env.audit.read().select("source_id", "status"),
        [(str(index), "success") for index in range(60)],
    )


def test_close_stale_runs_skips_recent_runs_and_is_idempotent(env):
    for name, age in {
        "stale": timedelta(hours=24, microseconds=1),
        "recent": timedelta(hours=24),
    }.items():
        env.at(NOW - age).audit.start_run(name, "bronze")
    audit = env.at(NOW).audit
    assert collect_sorted_values(audit.close_stale_runs(), "source_id") == ["stale"]
    assert audit.close_stale_runs().isEmpty()
    runs_df = audit.read().select("source_id", "status", "end_time")
    assert_rows_equal(runs_df, [("stale", "failed", NOW), ("recent", "running", None)])


@pytest.mark.parametrize("name", ["../other", "bronze..x", "bronze/x", "_hidden.x", ""])
def test_rejects_path_traversal_and_invalid_table_names(env, name):
    with pytest.raises(ValueError):
        env.table(name)


def test_sql_resolves_table_placeholders_and_preserves_other_braces(
    spark, env, landing
):
    env.table("silver.codes").append(frame(spark, "code string", [("aa",), ("b",)]))
    env.control.register(**landing.config("aa"))
    query = "SELECT code, '{}' FROM {silver.codes} JOIN {config.file_sources} ON code = source_id AND code RLIKE 'a{2}'"
    assert_rows_equal(env.sql(query), [("aa", "{}")])
    assert_rows_equal(env.sql("SELECT '{x}'"), [("{x}",)])


def test_views_reflect_only_commits_from_their_own_environment(spark, env, landing):
    view_env = replace(env, name="viewed").set_up()
    other_env = replace(env, name="other").set_up()
    view_env.register_views()
    for target_env in (view_env, view_env, other_env):
        target_env.table("bronze.codes").append(
            frame(spark, "code string", [(target_env.name,)])
        )
        target_env.control.register(**landing.config(target_env.name))
    assert collect_sorted_values(spark.table("viewed_bronze_codes"), "code") == [
        "viewed",
        "viewed",
    ]
    assert_rows_equal(
        spark.sql("SELECT source_id FROM viewed_config_file_sources"), [("viewed",)]
    )


def test_bulk_registration_skips_incomplete_calls(spark, env, landing):
    calls = [
        {"call_type": "register", "called_at": NOW, **landing.config(name)}
        for name in "ab"
    ]
    calls[1]["load_type"] = None
    env.control.register_all(
        create_small_dataframe(spark, calls, FEEDS["control_calls"])
    )
    assert_rows_equal(
        env.control.read().select("source_id", "is_active", "created_at"),
        [("a", True, NOW)],
    )


def test_control_and_audit_clones_include_latest_source_changes_and_discard_target_changes(
    env, landing
):
    dev_env = replace(env, name="dev").set_up()
    for current_env in (env, dev_env):
        current_env.control.register(**landing.config(current_env.name))
        current_env.audit.start_run(current_env.name, "bronze")
    for name in ("config.file_sources", "audit.pipeline_runs"):
        assert clone(env.table(name), dev_env.table(name)).total_rows == 1
        assert collect_sorted_values(dev_env.read(name), "source_id") == ["prod"]


@pytest.mark.parametrize("earlier", [{"version": 1}, {"timestamp": NOW + timedelta(1)}])
def test_restoring_control_table_reverts_later_changes(
    spark, tmp_path, landing, earlier
):
    env = Environment(spark, str(tmp_path)).at(NOW).set_up()
    env.control.register(**landing.config("a"))
    if "version" in earlier:
        env.consolidate()
    env = env.at(NOW + timedelta(2))
    env.control.deactivate("a")
    restored = restore(env.table("config.file_sources"), **earlier)
    assert env.control.source("a").is_active
    assert collect_sorted_values(
        env.control.read(restored.version - 1), "is_active"
    ) == [False]
