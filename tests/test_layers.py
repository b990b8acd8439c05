"""Tests for silver runs, gold tables and the end-to-end bronze/silver/gold workflow."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from random import Random

import pytest

from tests.support import assert_rows_equal, frame, settings, collect_sorted_values
from tierhouse import (
    BronzeLoader,
    SilverTable,
    Workflow,
    optimize,
    refine_all,
    restore,
    vacuum,
)
from tierhouse.errors import LoadStopped, DataQualityError, InvalidRuleError
from tierhouse.layers.gold import IncrementalTotals
from tierhouse.layers.silver import upsert_with_rollback, refine, refine_incremental
from tierhouse.settings import FOLDER_SCALE_BYTES

SCHEMA = "record_id int, id int, amount int"
RULES = '{"min_rows": 1, "value_ranges": {"amount": {"min": 0}}}'
SALES = SilverTable("sales", ["id"], RULES)
WORKFLOW = Workflow(
    [SALES], {"total": "SELECT sum(amount) AS amount FROM {silver.sales}"}
)


def get_silver_run_row_counts(env) -> list[int]:
    return [
        run.rows_processed
        for run in env.audit.read()
        .where("layer = 'silver'")
        .orderBy("start_time")
        .collect()
    ]


def test_quarantined_update_keeps_existing_row_and_rerun_is_idempotent(spark, env):
    refine(env, SALES, frame(spark, SCHEMA, [(1, 1, 10), (2, 2, 20)]))
    for _ in range(2):
        result = refine(
            env,
            SALES,
            frame(
                spark, SCHEMA, [(3, 1, -1), (4, 2, None), (5, None, -5), (5, None, -5)]
            ),
        )
        assert_rows_equal(env.read(SALES.name), [(1, 1, 10), (4, 2, None)])
        expected_failures = [
            (3, "range_check:amount"),
            (5, "null_check:id,range_check:amount"),
        ]
        assert_rows_equal(
            env.read(SALES.quarantine).select("record_id", "failed_checks"),
            expected_failures,
        )
    assert [check["observed"] for check in result.checks] == [1, 3, 2]
    assert env.checks.read().count() == 9


def test_batch_below_min_rows_is_not_written(spark, env):
    with pytest.raises(DataQualityError):
        refine(env, SALES, frame(spark, SCHEMA))
    assert not env.has_table(SALES.name) and collect_sorted_values(
        env.audit.read(), "status"
    ) == ["failed"]


def test_silver_reads_only_bronze_rows_appended_since_last_run(spark, env):
    bronze = env.table("bronze.sales")
    bronze.append(frame(spark, SCHEMA, [(1, 1, 10), (2, 2, 20)]))
    refine_incremental(env, SALES, "bronze.sales")
    assert refine_incremental(env, SALES, "bronze.sales") is None
    optimize(bronze)
    assert refine_incremental(env, SALES, "bronze.sales") is None
    bronze.append(frame(spark, SCHEMA, [(3, 1, 30)]))
    optimize(bronze)
    refine_incremental(env, SALES, "bronze.sales")
    assert get_silver_run_row_counts(env) == [2, 1] and collect_sorted_values(
        env.read(SALES.name), "amount"
    ) == [20, 30]


@pytest.mark.parametrize(
    ("undone", "amounts"), [(True, [10, 30]), (False, [10, 20, 30])]
)
def test_silver_falls_back_to_full_read_after_bronze_restore_or_vacuum(
    spark, env, undone, amounts
):
    bronze = env.table("bronze.sales")
    bronze.append(frame(spark, SCHEMA, [(1, 1, 10)]))
    refine_incremental(env, SALES, "bronze.sales")
    bronze.append(frame(spark, SCHEMA, [(2, 2, 20)]))
    if undone:
        restore(bronze, 0)
    bronze.append(frame(spark, SCHEMA, [(3, 3, 30)]))
    if not undone:
        vacuum(bronze, retain_hours=0)
    refine_incremental(env, SALES, "bronze.sales")
    assert collect_sorted_values(env.read(SALES.name), "amount") == amounts


def test_upsert_failing_validation_is_rolled_back_and_readable_by_time_travel(
    spark, env
):
    table = env.table(SALES.name)
    table.append(frame(spark, SCHEMA, [(1, 1, 10), (2, 2, -1)]))
    with pytest.raises(DataQualityError, match="Version 1 was rolled back"):
        upsert_with_rollback(
            env, "sales", frame(spark, SCHEMA, [(3, 1, -10)]), ["id"], RULES
        )
    upsert_with_rollback(
        env, "sales", frame(spark, SCHEMA, [(3, 1, 11)]), ["id"], RULES
    )
    assert [
        collect_sorted_values(table.read(version), "amount") for version in (1, 2, 3)
    ] == [[-10, -1], [-1, 10], [-1, 11]]
    assert collect_sorted_values(env.audit.read(), "status") == ["failed", "success"]


@pytest.mark.parametrize("method", [{}, {FOLDER_SCALE_BYTES.key: 200}])
def test_incremental_totals_match_full_recompute(spark, env, method):
    rng = Random(3)
    schema = "record_id int, id int, account string, amount decimal(18,2)"
    amounts = [None, Decimal("0.10"), Decimal(-7)]
    records = [
        (n, rng.randrange(9), rng.choice([None, *"abcdef"]), rng.choice(amounts))
        for n in range(30)
    ]
    totals = IncrementalTotals(
        env.table("silver.lines"), env.table("gold.totals"), ["id"], ["account"]
    )
    with settings(spark, method):
        for batch in (records[10:20], records[:10], records[20:], records[10:20]):
            totals.apply(frame(spark, schema, batch))
    amounts_by_account = defaultdict(list)
    for _, _, account, amount in {record[1]: record for record in records}.values():
        amounts_by_account[account].append(amount or 0)
    assert_rows_equal(
        totals.totals.read(),
        [
            (account, len(values), sum(values))
            for account, values in amounts_by_account.items()
        ],
    )


def test_workflow_overwrites_gold_and_audits_every_layer(env, landing):
    env.control.register(**landing.config("sales"))
    for lines, expected in ((["1,1,10", "2,2,20"], 30), (["3,1,5", "4,3,-1"], 25)):
        landing.put("sales/today.csv", "record_id,id,amount", *lines)
        assert_rows_equal(WORKFLOW.run(BronzeLoader(env))["total"], [(expected,)])
    run_counts_df = env.audit.read().groupBy("layer", "status").count()
    assert_rows_equal(
        run_counts_df, [(layer, "success", 2) for layer in ("bronze", "silver", "gold")]
    )


def test_workflow_skips_downstream_layers_after_failure(env, landing):
    env.control.register(**landing.config("sales"))
    with pytest.raises(LoadStopped):
        WORKFLOW.run(BronzeLoader(env))
    landing.put("sales/today.csv", "record_id,id,amount")
    with pytest.raises(DataQualityError):
        WORKFLOW.run(BronzeLoader(env))
    runs_df = env.audit.read().select("layer", "status")
    assert_rows_equal(
        runs_df, [("bronze", "failed"), ("bronze", "success"), ("silver", "failed")]
    )


def test_all_null_column_infers_type_from_first_non_null_values(env, landing):
    env.control.register(**landing.config("sales"))
    for lines in ([], ["9,1,", "10,1,"], ["11,2,5"]):
        landing.put("sales/today.csv", "record_id,id,amount", *lines)
        BronzeLoader(env).run_source("sales")
    assert env.read("bronze.sales").dtypes[:3] == [
        ("record_id", "int"),
        ("id", "int"),
        ("amount", "int"),
    ]
    refine_incremental(env, SALES, "bronze.sales")
    assert collect_sorted_values(env.read(SALES.name), "record_id") == [10, 11]


def test_duplicates_do_not_count_toward_min_rows(spark, env):
    with pytest.raises(DataQualityError):
        refine(
            env,
            SilverTable("sales", ["id"], '{"min_rows": 2}'),
            frame(spark, SCHEMA, [(1, 1, 10)] * 2),
        )


def test_upsert_with_referential_rule_commits_or_rolls_back(spark, env):
    table = env.table(SALES.name)
    rules = '{"referential": {"id": "shops.id"}}'
    table.append(frame(spark, SCHEMA, [(1, 1, 10)]))
    with pytest.raises(InvalidRuleError):
        upsert_with_rollback(
            env, "sales", frame(spark, SCHEMA, [(2, 2, 20)]), ["id"], rules
        )
    assert table.version().version == 0
    env.table("bronze.shops").append(frame(spark, "id int", [(1,), (2,)]))
    upsert_with_rollback(
        env, "sales", frame(spark, SCHEMA, [(2, 2, 20)]), ["id"], rules
    )
    with pytest.raises(DataQualityError):
        upsert_with_rollback(
            env, "sales", frame(spark, SCHEMA, [(3, 3, 30)]), ["id"], rules
        )
    assert collect_sorted_values(table.read(), "id") == [1, 2]


def test_configured_source_without_sequence_column_loads_silver_and_quarantines_invalid_rows(
    env, landing
):
    env.control.register(
        **landing.config("sales", dq_rules='{"value_ranges": {"AMOUNT": {"min": 0}}}')
    )
    env.refinements.configure("sales", ["sale_id"])
    for lines in (["1,30", "2,-1", "2,-1", "3,-2", ",5"], ["1,10", "2,-1"]):
        landing.put("sales/today.csv", "Sale_ID,Amount", *lines)
        Workflow().run(BronzeLoader(env))
    silver_df = env.read("silver.sales")
    assert silver_df.columns[:2] == ["Sale_ID", "Amount"] and [
        row[:2] for row in silver_df.collect()
    ] == [(1, 10)]
    expected_failures = [
        (2, "range_check:Amount"),
        (3, "range_check:Amount"),
        (None, "null_check:Sale_ID"),
    ]
    assert_rows_equal(
        env.read("quarantine.sales").select("sale_id", "failed_checks"),
        expected_failures,
    )


def test_scd2_history_accepts_late_arriving_records_and_quarantines_conflicts(
    spark, env, landing
):
    env.control.register(**landing.config("terms"))
    env.refinements.configure("terms", ["id"], history_by="at")
    for rows in (
        [(1, 10, 30), (1, 10, 30), (1, 30, 30), (2, 10, 5), (1, None, 1)],
        [(1, 20, None), (2, 10, 6)],
    ):
        env.table("bronze.terms").append(frame(spark, "id int, at int, days int", rows))
        refine_all(env)
    history_df = env.read("silver.terms").select("id", "valid_from", "days", "valid_to")
    assert_rows_equal(
        history_df, [(1, 10, 30, 20), (1, 20, None, 30), (1, 30, 30, None)]
    )
    expected_failures = [(1, "null_check:at"), (5, "conflict"), (6, "conflict")]
    assert_rows_equal(
        env.read("quarantine.terms").select("days", "failed_checks"), expected_failures
    )


def test_recheck_releases_quarantined_records_without_overwriting_newer_rows(
    spark, env, landing
):
    env.control.register(
        **landing.config(
            "sales", dq_rules='{"min_rows": 1, "referential": {"amount": "prices.id"}}'
        )
    )
    env.refinements.configure("sales", ["id"], recheck=True)
    env.table("bronze.sales").append(
        frame(spark, SCHEMA, [(1, 1, 20), (2, 1, 10), (3, 2, 20), (4, 3, 30)])
    )
    for price, silver_ids, quarantined_ids in ((10, [2], [1, 3, 4]), (20, [2, 3], [4])):
        env.table("bronze.prices").append(frame(spark, "id int", [(price,)]))
        refine_all(env)
        assert [
            collect_sorted_values(env.read(name), "record_id")
            for name in (SALES.name, SALES.quarantine)
        ] == [silver_ids, quarantined_ids]
