"""Tests for data quality rules and checks. The invalid rule definitions in this module are synthetic test data."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.support import assert_rows_equal, frame
from tierhouse import Verdict, validate
from tierhouse.errors import DataQualityError, InvalidRuleError
from tierhouse.quality.profiling import profile_columns, learn_ranges
from tierhouse.quality.rules import InRange, resolve_checks, explode_rules
from tierhouse.quality.validation import with_failed_checks

SCHEMA = "id bigint, rate double, text string, day date, address struct<country:string>"
ROWS = [
    (1, 0.0, " 5 ", date(2025, 1, 1), {"country": "NA"}),
    (2, 0.25, "5.01", date(2025, 12, 31), {"country": None}),
    (2**53 + 1, float("nan"), "NaN", date(2026, 1, 1), None),
    (None, -0.01, "", None, {"country": "na"}),
    (None, None, None, None, {"country": "na"}),
]


@pytest.fixture
def rows(spark):
    return frame(spark, SCHEMA, ROWS)


@pytest.fixture
def lookups(spark):
    return {
        "ref.countries": frame(
            spark, "code string", [("NA",), ("NA",), ("2",), (None,)]
        )
    }


def test_validate_returns_one_row_per_check_with_overall_status(rows):
    rules = '{"null_cols": ["id", "id"], "min_rows": 5, "value_ranges": {"rate": {"min": 0, "max": 0.25}}, "x": 1}'
    expected = [
        ("null_check:id", 2, False, "2 nulls in 'id'", 3, False),
        ("min_row_count", 5, True, "5 rows found, minimum: 5", 3, False),
        ("range_check:rate", 2, False, "2 values outside range in 'rate'", 3, False),
    ]
    assert_rows_equal(validate(rows, rules), expected)
    with pytest.raises(DataQualityError, match="2 nulls in 'id'; 2 values"):
        Verdict.of(rows, rules).require()


@pytest.mark.parametrize(
    ("rules", "observed"),
    [
        ({"null_cols": ["rate"]}, 1),
        ({"null_cols": ["text"]}, 1),
        ({"null_cols": ["address.country"]}, 2),
        ({"value_ranges": {"rate": {"min": 0}}}, 1),
        ({"value_ranges": {"rate": {}}}, 0),
        ({"value_ranges": {"text": {"max": 5}}}, 1),
        ({"value_ranges": {"id": {"max": 2**53}}}, 1),
        ({"value_ranges": {"day": {"min": "2025-01-01", "max": "2025-12-31"}}}, 1),
        ({"referential": {"address.country": "ref.countries.code"}}, 2),
        ({"referential": {"id": "ref.countries.code"}}, 2),
    ],
)
def test_violation_count_matches_rows_flagged_for_quarantine(
    rows, lookups, rules, observed
):
    (check,) = Verdict.of(rows, json.dumps(rules), lookups).checks
    flagged_df = with_failed_checks(rows, json.dumps(rules), lookups)
    assert check["observed"] == observed and flagged_df.columns == [
        *rows.columns,
        "failed_checks",
    ]
    assert_rows_equal(
        flagged_df.select("failed_checks"),
        [(check["check_name"],)] * observed + [("",)] * (len(ROWS) - observed),
    )


@pytest.mark.parametrize(
    "rules", [None, "", "{}", '{"null_cols": [], "min_rows": null}']
)
def test_rules_without_checks_pass(rows, rules):
    result = Verdict.of(rows, rules)
    assert (
        result.passed and result.total_checks == 0 and validate(rows, rules).isEmpty()
    )


def test_empty_input_fails_only_min_row_count_check(spark, lookups):
    rules = '{"null_cols": ["id"], "min_rows": 1, "referential": {"text": "ref.countries.code"}}'
    result_df = validate(frame(spark, SCHEMA), rules, lookups).select(
        "check_name", "observed", "passed"
    )
    assert_rows_equal(
        result_df,
        [
            ("null_check:id", 0, True),
            ("min_row_count", 0, False),
            ("referential:text", 0, True),
        ],
    )


@pytest.mark.parametrize(
    "rules",
    [
        '{"null_cols": ["id"',
        "[]",
        '{"min_rows": "many"}',
        '{"min_rows": NaN}',
        '{"null_cols": "id"}',
        '{"null_cols": ["currency"]}',
        '{"null_cols": ["address.zip"]}',
        '{"value_ranges": {"day": {"max": "soon"}}}',
        '{"value_ranges": {"rate": {"max": "high"}}}',
        '{"referential": {"id": "nowhere.id"}}',
        '{"referential": {"id": "ref.countries.id"}}',
    ],
)
def test_invalid_rules_fail_fast(rows, lookups, rules):
    with pytest.raises(InvalidRuleError):
        validate(rows, rules, lookups)


def test_explode_rules_matches_resolve_checks(spark):
    rule_sets = [
        '{"null_cols": ["a", "A b", "a"], "min_rows": 0}',
        '{"value_ranges": {"x": {"max": 1}, "y": {}}, "referential": {"x": "t.k"}, "owner": "me"}',
        "{}",
        "",
        None,
    ]
    exploded_df = explode_rules(frame(spark, "dq_rules string", zip(rule_sets))).select(
        "dq_rules", "check_name"
    )
    assert_rows_equal(
        exploded_df,
        [(rules, check.name) for rules in rule_sets for check in resolve_checks(rules)],
    )


def test_learned_range_resolves_to_range_check(spark):
    range_row = learn_ranges(
        spark.range(1, 201).selectExpr("'a' AS key", "id AS amount"), ["key"], "amount"
    ).first()
    assert resolve_checks(range_row.dq_rules) == [InRange("amount", 2, 198)]


def test_profile_uses_native_type_ordering_and_includes_all_null_columns(spark):
    df = frame(spark, "n int, empty string", [(10, None), (9, None), (None, None)])
    expected = [
        ("n", 3, 1, 2, "9", "10", "9", 1),
        ("empty", 3, 3, 0, None, None, None, 0),
    ]
    assert_rows_equal(profile_columns(df, ["n", "empty"]), expected)
