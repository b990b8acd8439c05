"""Test that every job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

import duckdb
import pytest

from tests.support import assert_matches_sql, get_data_dir
from tierhouse.plans.catalog import all_jobs, expected_sql
from tierhouse.plans.feeds import FEEDS
from tierhouse.session import started
from tierhouse.settings import FILES_PER_STEP, FOLDER_SCALE_BYTES, MIN_SLICE_ROWS

JOBS_WITH_EXPECTED_SQL = {
    name: job for name, job in all_jobs().items() if expected_sql(job)
}

# Force code paths normally reached only at scale: sliced windows, multi-directory tables, streams with
# multiple micro-batches, and non-broadcast joins.
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS.key: 4,
    FOLDER_SCALE_BYTES.key: 2000,
    FILES_PER_STEP.key: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

# Per feed: the record ID column, and the hot values assigned to a third of the records to create skew.
SKEWED_VALUES = {
    "gl_transactions": ("record_id", {"journal_id": "7", "account_code": "'L2100'"}),
    "ap_invoices": (
        "record_id",
        {"vendor_id": "7", "invoice_number": "'x-1'", "amount": "5"},
    ),
    "vendor_master": ("record_id", {"tax_ref": "' tx1'"}),
    "expense_claims": ("record_id", {}),
    "customer_feed": ("record_id", {"customer_id": "7"}),
    "ar_invoices": ("invoice_id", {"customer_id": "7"}),
    "ar_receipts": ("receipt_id", {"invoice_id": "min(invoice_id) OVER ()"}),
    "control_calls": ("call_id", {"source_id": "'gl_transactions'"}),
    "audit_log": ("log_id", {"source_id": "'busy'", "layer": "'bronze'"}),
}
NON_NULLABLE_COLUMNS = {
    "record_id",
    "file_name",
    "landed_at",
    "call_type",
    "called_at",
    "run_id",
    "layer",
}

# Synthetic files with values that lossy type inference would corrupt, keyed by file name and arrival month.
EDGE_CASE_FILES = {
    (
        "bank_statements/odd.csv",
        2,
    ): "line_id;narrative;amount\n9007199254740993;00123;1.10\n7;TRUE;n/a\n",
    ("payroll_postings/odd.csv", 2): "9007199254740993|0100|2025-02-01|1.10|5.50\n",
    (
        "card_charges/odd-1.csv",
        1,
    ): "charge_id,batch_ref,fee,terminal\n1,9007199254740993,1.50,007\n",
    ("card_charges/odd-2.csv", 12): "fee,charge_id,contactless\nn/a,2,TRUE\n",
    (
        "purchase_orders/0.json",
        1,
    ): '{"ORDER_ID": 1, "note": "a", "Note": 2.5}\n{"order_id": 9007199254740993}\n',
}


@pytest.fixture(scope="module")
def hostile_feeds(tmp_path_factory) -> str:
    """Write copies of the smallest feeds with hot keys, nulls in nullable columns, duplicates and shuffled rows."""
    output_dir = tmp_path_factory.mktemp("hostile")
    connection = duckdb.connect()
    for feed in FEEDS:
        source_sql = f"'{get_data_dir('sf0.001')}/{feed}.parquet'"
        if feed in SKEWED_VALUES:
            id_column, hot_values = SKEWED_VALUES[feed]
            non_nullable = (
                NON_NULLABLE_COLUMNS
                | {id_column}
                | ({"source_id", "status"} if feed == "audit_log" else set())
            )
            select_exprs = []
            for name, data_type, *_ in connection.execute(
                f"DESCRIBE FROM {source_sql}"
            ).fetchall():
                expr = (
                    f"if(hash({id_column}) % 3 = 0, {hot_values[name]}, {name})"
                    if name in hot_values
                    else name
                )
                if name not in non_nullable:
                    expr = f"if(hash({id_column} || '{name}') % 12 = 0, NULL, {expr})"
                select_exprs.append(f"{expr}::{data_type} AS {name}")
            copy_count = (
                1
                if feed in ("ar_receipts", "control_calls")
                else f"1 + (hash({id_column}) % 5 = 0)::INT"
            )
            perturbed_sql = f"(SELECT {', '.join(select_exprs)} FROM {source_sql})"
            source_sql = f"(SELECT t.* FROM {perturbed_sql} t, range({copy_count}) ORDER BY hash(t, range))"
        if feed == "landing_files":
            files = EDGE_CASE_FILES.items()
            extra_rows = (
                f"('landing/{name}', TIMESTAMP '2025-{month}-15', '{text}')"
                for (name, month), text in files
            )
            source_sql = f"(FROM {source_sql} UNION ALL VALUES {', '.join(extra_rows)})"
        connection.execute(f"COPY (FROM {source_sql}) TO '{output_dir}/{feed}.parquet'")
    return str(output_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, hostile_feeds):
    """Yield futures for the selected comparisons, run concurrently because one small job leaves most cores idle."""
    stress_session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        stress_session.conf.set(key, value)
    scenarios = {
        "recorded": (spark, get_data_dir("sf0.01")),
        "hostile": (stress_session, hostile_feeds),
    }

    def run_comparison(case: tuple[str, str]) -> None:
        job, (session, data_dir) = JOBS_WITH_EXPECTED_SQL[case[0]], scenarios[case[1]]
        assert_matches_sql(job(session, data_dir), expected_sql(job), data_dir)

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    cases = [(params["name"], params["feeds"]) for params in selected_params]
    with started(spark, run_comparison, cases, workers=6) as futures:
        yield dict(zip(cases, futures))


@pytest.mark.parametrize("feeds", ["recorded", "hostile"])
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(comparisons, name, feeds):
    comparisons[name, feeds].result()
