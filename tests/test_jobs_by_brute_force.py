"""Test jobs with no SQL equivalent on small edge-case feeds, using round trips, brute force or holdout accuracy."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import mean

import pytest

from tests.support import assert_rows_equal, write_feeds
from tierhouse.plans.audit.jobs import duration_percentiles
from tierhouse.plans.bronze import deliveries, landing, loads
from tierhouse.plans.gold.reports import late_payment_risk
from tierhouse.plans.quality.profiles import ledger_distinct_estimates
from tierhouse.plans.silver import cleansing
from tierhouse.plans.tables import layout

YEAR_START = datetime(2025, 1, 1)
OCTOBER_START = datetime(2025, 10, 1)
EXPENSE_CATEGORIES = [
    "rent",
    "fuel",
    "wages",
    "paper",
    "freight",
    "audit",
    "coffee",
    "power",
]


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture
def ledger(chance) -> list[dict]:
    """Generate ledger lines with nulls, edge-case text and duplicates, with a third skewed to one account and date."""
    lines = []
    for record_id in range(2400):
        landed_at = YEAR_START + timedelta(
            days=chance.randrange(365), seconds=chance.randrange(86_400)
        )
        posting_date = landed_at.date() - timedelta(int(chance.expovariate(0.1)) - 3)
        values = {
            "journal_id": record_id // 4,
            "line_no": record_id % 4,
            "entity_code": chance.choice(["E1", " e2"]),
            "account_code": (
                "L2100"
                if record_id % 3 == 0
                else f"{chance.choice('AELR')}{chance.randrange(50)}"
            ),
            "posting_date": date(2025, 6, 30) if record_id % 3 == 0 else posting_date,
            "amount": Decimal(chance.randrange(-(10**17), 10**17)) / 100,
            "description": chance.choice(
                [
                    "",
                    " padded ",
                    'say "a,b"',
                    "two\nlines\\",
                    "é漢",
                    f"text {record_id}",
                ]
            ),
        }
        non_null = {
            name: value for name, value in values.items() if chance.random() > 0.05
        }
        lines.append(
            {
                **non_null,
                "record_id": record_id,
                "file_name": f"gl_{landed_at:%m}.csv",
                "landed_at": landed_at,
            }
        )
    return lines + chance.sample(lines, 200)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def is_approx_percentile(estimate: int, values: list[int], percentile: int) -> bool:
    below = sum(value < estimate for value in values)
    at_or_below = sum(value <= estimate for value in values)
    return (
        below < at_or_below
        and 100 * below <= (percentile + 1) * len(values)
        and 100 * at_or_below >= (percentile - 1) * len(values)
    )


def test_ledger_rows_after_watermark_round_trip_through_csv(spark, tmp_path, ledger):
    source = {
        "source_id": "gl_transactions",
        "source_path": "gl/",
        "file_format": "csv",
        "target_table": "bronze.gl",
    }
    watermark = {
        "watermark_column": "posting_date",
        "last_loaded_at": datetime(2025, 3, 31, 10),
        "created_at": YEAR_START,
    }
    sources = [
        {**source, "load_type": "full"},
        {**source, **watermark, "load_type": "incremental", "delimiter": "|"},
    ]
    result_df = loads.load_ledger(
        spark, write_feeds(tmp_path, gl_transactions=ledger, file_sources=sources)
    )

    new_lines = [
        line
        for line in ledger
        if line.get("posting_date", date.min) > date(2025, 3, 31)
    ]
    columns = [name for name in result_df.columns if not name.startswith("_")]
    assert_rows_equal(
        result_df.select(columns),
        [
            [None if line.get(c) == "" else line.get(c) for c in columns]
            for line in new_lines
        ],
    )
    rows = result_df.collect()
    assert all(
        ledger[row.record_id]["file_name"] in row["_source_file"] for row in rows
    )
    ((loaded_at, *load_metadata),) = {row[-3:] for row in rows}
    assert loaded_at > YEAR_START and load_metadata == [
        "gl_transactions",
        "incremental",
    ]


def test_full_loads_preserve_all_rows_and_snapshot_order(spark, tmp_path):
    vendors = [
        (1, 7, " a ", 3),
        (1, 7, " a ", 3),
        (2, None, "", 1),
        (3, 7, None, 2),
        (4, 7, "b", 2),
    ]
    records = [
        {
            "record_id": record_id,
            "vendor_id": vendor_id,
            "vendor_name": name,
            "landed_at": datetime(2025, month, 1),
        }
        for record_id, vendor_id, name, month in vendors
    ]
    result_df = loads.full_vendor_loads(
        spark, write_feeds(tmp_path, vendor_master=records)
    )
    assert_rows_equal(
        result_df.select("record_id", "vendor_id", "vendor_name", "load_no"), vendors
    )
    assert [
        load_no
        for _, load_no in sorted(
            set(result_df.select("_ingested_at", "load_no").collect())
        )
    ] == [1, 2, 3]


def test_initial_load_of_onboarded_source_ingests_all_rows(spark, tmp_path):
    invoices = [
        {"invoice_id": 1},
        {"invoice_id": 1},
        {"invoice_id": 2, "invoice_date": date(1999, 1, 1)},
    ]
    (row,) = loads.onboard_source(
        spark, write_feeds(tmp_path, ar_invoices=invoices)
    ).collect()
    expected_config = (
        "ar_invoices",
        "parquet",
        True,
        "bronze.ar_invoices",
        "incremental",
        "invoice_date",
        None,
        True,
    )
    assert (
        row[:8] == expected_config
        and row.last_loaded_at > YEAR_START
        and row[9:] == ("bronze", "success", 3)
    )


def test_schema_log_records_added_and_widened_columns(spark, tmp_path):
    csv_by_month = {
        1: "id,fee\n1,2\n3",
        2: "",
        4: "fee,id,shop\r\n2.5,4,a\r\n",
        7: "id\n5",
        10: "id,fee\n3000000000,1",
    }
    files = [
        {
            "file_path": f"landing/card_charges/{month}.csv",
            "landed_at": datetime(2025, month, 1),
            "file_text": text,
        }
        for month, text in csv_by_month.items()
    ]
    changes_df = landing.card_charge_schema_changes(
        spark, write_feeds(tmp_path, landing_files=files)
    )
    added = [
        (0, "id", None, "int"),
        (0, "fee", None, "int"),
        (1, "shop", None, "string"),
    ]
    widened = [(1, "fee", "int", "double"), (3, "id", "int", "bigint")]
    assert_rows_equal(
        changes_df.where("NOT startswith(column_name, '_')").drop("ordinal"),
        added + widened,
    )


def test_lateness_percentiles_are_within_one_percent(spark, tmp_path, ledger):
    lateness = group_by_key(
        (
            (line.get("entity_code"), line["landed_at"].month),
            (line["landed_at"].date() - line["posting_date"]).days,
        )
        for line in ledger
        if "posting_date" in line
    )
    rows = deliveries.ledger_lateness(
        spark, write_feeds(tmp_path, gl_transactions=ledger)
    ).collect()
    assert len(rows) == len(lateness)
    for row in rows:
        days = lateness[row.entity_code, row.month_start.month]
        assert (row.row_count, row.max_days) == (len(days), max(days))
        assert all(
            is_approx_percentile(row[f"p{percentile}_days"], days, percentile)
            for percentile in (50, 90, 99)
        )


def test_duration_percentiles_are_within_one_percent(spark, tmp_path, chance):
    audit_log, durations = [], defaultdict(list)
    for i in range(9000):
        run = {
            "run_id": str(i),
            "source_id": f"s{int(chance.expovariate(1.2))}",
            "layer": "bronze",
        }
        status = chance.choice(["success"] * 5 + ["failed"])
        micros = chance.randrange(-(10**6), 10**8)
        start_time = chance.choice([YEAR_START] * 9 + [None])
        end_event = {
            **run,
            "log_id": 2 * i + 1,
            "status": status,
            "end_time": YEAR_START + timedelta(0, 0, micros),
        }
        audit_log += [
            end_event,
            end_event,
            {**run, "log_id": 2 * i, "status": "running", "start_time": start_time},
        ]
        if start_time and status == "success" and micros >= 0:
            durations[run["source_id"]].append(micros // 1000)
    rows = duration_percentiles(
        spark, write_feeds(tmp_path, audit_log=audit_log)
    ).collect()
    assert len(rows) == len(durations)
    for row in rows:
        durations_ms = durations[row.source_id]
        assert (row.run_count, row.max_ms) == (len(durations_ms), max(durations_ms))
        assert is_approx_percentile(
            row.p50_ms, durations_ms, 50
        ) and is_approx_percentile(row.p95_ms, durations_ms, 95)


def test_distinct_estimates_are_within_five_percent(spark, tmp_path, ledger):
    rows = ledger_distinct_estimates(
        spark, write_feeds(tmp_path, gl_transactions=ledger)
    ).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 6 * 13
    for column, month, non_null_count, estimate in rows:
        lines = (
            line
            for line in ledger
            if month is None or line["landed_at"].month == month.month
        )
        values = [line[column] for line in lines if column in line]
        assert non_null_count == len(values) and abs(
            estimate - len(set(values))
        ) <= 0.05 * len(set(values))


def test_rejected_values_are_counted_once_per_record(spark, tmp_path):
    # The malformed claims are synthetic test data.
    malformed = {
        "record_id": 1,
        "claim_no": "x1",
        "claim_date": "2025-02-30",
        "amount": "ten",
        "approved": " YES ",
    }
    claims = [
        malformed,
        malformed,
        {"record_id": 2, "amount": "1,2", "claim_no": "  "},
        {"record_id": 3},
    ]
    counts_df = cleansing.rejected_claim_values(
        spark, write_feeds(tmp_path, expense_claims=claims)
    )
    expected = {"claim_no": 1, "claim_date": 1, "amount": 2, "approved": 0}
    assert_rows_equal(
        counts_df,
        [
            (f"rejected:{column}", count, count == 0)
            for column, count in expected.items()
        ],
    )


def test_account_suggestions_are_accurate_on_holdout_without_label_leakage(
    spark, tmp_path, chance, ledger
):
    labels = {}
    accounts = [
        {"account_code": category.upper()}
        for category in [*EXPENSE_CATEGORIES, "unused"]
    ]
    for line in ledger:
        category = labels[line.get("journal_id"), line.get("line_no")] = chance.choice(
            EXPENSE_CATEGORIES
        )
        line["description"] = chance.choice(
            [f"Bill for {category} no. {line['record_id']}"] * 9 + [None]
        )
        candidate_codes = (
            [f" {category}"] * 8 + ["", "?"]
            if line["landed_at"] < OCTOBER_START
            else ["UNUSED", None]
        )
        line["account_code"] = chance.choice(candidate_codes)
    feeds = write_feeds(tmp_path, gl_transactions=ledger, gl_accounts=accounts)
    rows = cleansing.suggested_accounts(spark, feeds).collect()
    holdout_keys = {
        (line["journal_id"], line["line_no"])
        for line in ledger
        if {"journal_id", "line_no"} <= line.keys()
        and line["account_code"] in ("", "?", "UNUSED", None)
    }
    assert sorted(row[:2] for row in rows) == sorted(holdout_keys)
    assert all(row.needs_repair == (row.account_code != "UNUSED") for row in rows)
    assert all(row.suggested_code.lower() in EXPENSE_CATEGORIES for row in rows)
    assert mean(row.suggested_code.lower() == labels[row[:2]] for row in rows) > 0.85


@pytest.mark.parametrize(
    ("first_code", "suggested"), [("A", ["A"]), ("?", [None, None])]
)
def test_account_suggestions_handle_single_class_or_empty_training_set(
    spark, tmp_path, first_code, suggested
):
    lines = [
        {
            "record_id": i,
            "journal_id": 1,
            "line_no": i,
            "account_code": code,
            "landed_at": YEAR_START,
        }
        for i, code in enumerate([first_code, None])
    ]
    feeds = write_feeds(
        tmp_path, gl_transactions=lines, gl_accounts=[{"account_code": "A"}]
    )
    assert [
        row.suggested_code
        for row in cleansing.suggested_accounts(spark, feeds).collect()
    ] == suggested


def test_late_payers_score_higher_on_holdout_without_leaking_future_receipts(
    spark, tmp_path, chance
):
    invoices = [{"invoice_id": -1}]
    receipts = [{"receipt_id": -1}]
    labels = {}
    for invoice_id in range(1500):
        customer_id = chance.choice([None, *range(40)])
        due_date = YEAR_START.date() + timedelta(chance.randrange(365))
        status = chance.choice(["issued"] * 8 + [None, "void"])
        is_late = chance.random() < (0.8 if customer_id and customer_id % 2 else 0.2)
        invoice = {"invoice_id": invoice_id, "amount": Decimal(10)}
        invoices += [
            {
                **invoice,
                "customer_id": customer_id,
                "due_date": due_date,
                "status": status,
            }
        ] * chance.choice([1, 2])
        receipts.append(
            {
                **invoice,
                "receipt_id": invoice_id,
                "received_on": due_date + timedelta(is_late),
            }
        )
        if due_date >= OCTOBER_START.date() and status != "void":
            labels[invoice_id] = is_late

    rows = late_payment_risk(
        spark, write_feeds(tmp_path, ar_invoices=invoices, ar_receipts=receipts)
    ).collect()
    assert_rows_equal([(row.invoice_id, row.paid_late) for row in rows], labels.items())
    scores_by_label = group_by_key((row.paid_late, row.late_risk) for row in rows)
    assert all(0 < row.late_risk < 1 for row in rows)
    assert (
        mean(
            (a > b) + (a == b) / 2
            for a in scores_by_label[True]
            for b in scores_by_label[False]
        )
        > 0.7
    )

    past_receipts = [
        receipt
        for receipt in receipts
        if receipt.get("received_on", date.max) < OCTOBER_START.date()
    ]
    rescored_df = late_payment_risk(
        spark, write_feeds(tmp_path, ar_receipts=past_receipts)
    ).select("invoice_id", "late_risk")
    assert_rows_equal(rescored_df, [(row.invoice_id, row.late_risk) for row in rows])


def test_clustering_preserves_rows_and_enables_data_skipping_on_each_filter_column(
    spark, tmp_path, ledger
):
    result_df = layout.clustered_ledger(
        spark, write_feeds(tmp_path, gl_transactions=ledger)
    )
    rows = result_df.collect()
    assert_rows_equal(
        [row[:-1] for row in rows],
        [tuple(map(line.get, result_df.columns[:-1])) for line in ledger],
    )
    rows_per_file = Counter(row.data_file for row in rows)
    assert len(rows_per_file) >= 16 and max(rows_per_file.values()) <= len(rows) / 10
    for column in layout.LEDGER_FILTER_COLUMNS:
        values_by_file = group_by_key(
            (row.data_file, row[column]) for row in rows if row[column] is not None
        )
        ranges = [(min(values), max(values)) for values in values_by_file.values()]
        files_read = (
            sum(low <= value <= high for low, high in ranges)
            for values in values_by_file.values()
            for value in values
        )
        assert mean(files_read) / len(rows_per_file) <= layout.POOR_SKIPPING_THRESHOLD


def test_skipping_report_recommends_clustering_only_for_unclustered_layout(
    spark, tmp_path, ledger
):
    report = layout.ledger_skipping_report(
        spark, write_feeds(tmp_path, gl_transactions=ledger)
    ).collect()
    account_stats = {
        row.layout: row for row in report if row.column_name == "account_code"
    }
    assert (
        account_stats["appended"].needs_clustering
        and not account_stats["clustered"].needs_clustering
    )

    dates_by_file = group_by_key(
        (line["file_name"], line["posting_date"])
        for line in ledger
        if "posting_date" in line
    )
    ranges = [(min(days), max(days)) for days in dates_by_file.values()]
    files_read = [
        sum(low <= day <= high for low, high in ranges)
        for days in dates_by_file.values()
        for day in days
    ]
    (appended_stats,) = (
        row for row in report if row[:2] == ("appended", "posting_date")
    )
    assert (appended_stats.file_count, appended_stats.max_files_read) == (
        12,
        max(files_read),
    )
    assert appended_stats.mean_files_read == pytest.approx(mean(files_read))


def test_table_maintenance_preserves_rows_and_recent_versions(spark, tmp_path, ledger):
    ap_invoices = [{"invoice_id": 1, "landed_at": YEAR_START}] * 2
    ar_invoices = [
        *ap_invoices,
        {"invoice_id": 2, "landed_at": OCTOBER_START, "amount": Decimal(-1)},
    ]
    feeds = write_feeds(
        tmp_path,
        gl_transactions=ledger,
        ap_invoices=ap_invoices,
        ar_invoices=ar_invoices,
    )
    expected = [
        (
            "gl_transactions",
            4,
            5,
            len(ledger),
            sum(line.get("amount", 0) for line in ledger),
            4,
            1,
        ),
        ("ap_invoices", 1, 2, 2, 0, 1, 1),
        ("ar_invoices", 2, 3, 3, -1, 2, 1),
    ]
    assert_rows_equal(layout.routine_upkeep(spark, feeds), expected)
