"""Test common CLI workflows end to end."""

from __future__ import annotations

import json
import shlex

import pytest

from tests.support import assert_matches_sql, get_data_dir, collect_sorted_values
from tierhouse import Environment
from tierhouse.cli import main
from tierhouse.plans.catalog import expected_sql
from tierhouse.plans.feeds import DATA_FEEDS, read_feed
from tierhouse.plans.gold.workflow import payables_workflow
from tierhouse.sources.delivery import deliver


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, checks its exit status and returns its captured output."""

    def run_command(command: str, status: int = 0) -> str:
        assert (
            main(["--root", str(tmp_path / "lake"), *shlex.split(command)], spark)
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_source_lifecycle_from_registration_to_gold_table(
    spark, tmp_path, landing, run
):
    landing.put("sales/1.csv", "record_id;id;amount", "1;1;10", "2;1;15", "3;2;")
    run("setup")
    dq_rules = """'{"null_cols": ["amount"]}'"""
    run(
        f"register sales {landing.folder}/sales csv bronze.sales full --delimiter ';' --dq-rules {dq_rules}"
    )
    assert "sales\tsuccess\t3" in run("load")
    assert "FAILED\tnull_check:amount" in run("validate sales", status=1)
    run("refine sales id")
    run("sql 'SELECT sum(amount) AS total FROM {silver.sales}' --publish-as total")
    run("clone gold.total gold.total --to-env dev")
    assert collect_sorted_values(
        Environment(spark, str(tmp_path / "lake"), "dev").read("gold.total"), "total"
    ) == [15]

    run("load sales --infer-once")
    assert "added" in run("diff bronze.sales 0 1")
    assert "version 2: restore, 3 rows" in run("restore bronze.sales --version 0")
    assert "0 stale runs closed" in run("housekeeping")
    assert "bronze.sales\t3\t3\t1" in run("tables")
    assert "restore" in run("history bronze.sales")
    assert "nulls in" in run("report errors")
    run("deactivate sales")
    assert "sales\t" not in run("load")


def test_finance_workflow_runs_on_standard_sources(spark, tmp_path, landing, run):
    run(f"setup --finance-landing {landing.folder}")
    env = Environment(spark, str(tmp_path / "lake"))
    data_dir = get_data_dir("sf0.001")
    for source in env.control.active_sources():
        deliver(read_feed(spark, data_dir, source.source_id), source)
    (tmp_path / "schemas.json").write_text(json.dumps(DATA_FEEDS))
    run(
        f"workflow --schemas {tmp_path}/schemas.json --csv-option multiLine true --csv-option nullValue '<null>'"
    )
    assert_matches_sql(
        env.read("gold.monthly_payables"), expected_sql(payables_workflow), data_dir
    )
    assert "vendor_master\tpassed\tmin_row_count" in run("validate", status=1)
    assert "version 1: optimize" in run(
        "optimize silver.gl_transactions --zorder-by posting_date account_code"
    )
    run("vacuum silver.gl_transactions --retain-hours 0")
    assert "not 0" in run("show silver.gl_transactions --version 0", status=1)


def test_late_rows_are_loaded_by_backfill_watermark_reset_or_watch(landing, run):
    landing.put("sales/1.csv", "id,day", "1,2025-01-01", "2,2025-02-01")
    run("setup")
    for name in ("dated", "watched"):
        run(
            f"register {name} {landing.folder}/sales csv bronze.{name} incremental --watermark-column day"
        )
    run("mark dated 2025-01-15")
    assert "success\t1" in run("load dated")
    assert "success\t1" in run("backfill dated id")
    run("mark dated")
    assert "success\t2" in run("load dated")
    assert "success\t2" in run("watch watched") and "success\t0" in run("watch watched")


def test_failures_print_message_and_exit_with_status_1(landing, run):
    assert "no table" in run("sources", status=1)
    run(f"setup --finance-landing {landing.folder}")
    assert "not in the control table" in run("load nothing", status=1)
    assert "gl_transactions\tnot_run" in run("load", status=1)
    assert run("load --keep-going", status=1).count("\tfailed\t") == 3
    assert run("validate", status=1).count("FAILED\terror") == 3


def test_builtin_job_is_listed_and_runs(run):
    assert "quality.validate_ledger" in run("jobs")
    assert "4 rows" in run(
        f"job quality.validate_ledger {get_data_dir('sf0.001')} --into audit.ledger_checks"
    )
    assert "min_row_count" in run("show audit.ledger_checks --version 0")
