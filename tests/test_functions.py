"""Test column functions on individual values. The malformed values in this module are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame, settings
from tierhouse.functions import text
from tierhouse.functions.delimited import (
    count_fields,
    get_first_nonempty_line,
    split_fields,
)
from tierhouse.functions.inference import infer_type_mask, get_narrowest_type
from tierhouse.functions.jsontext import is_json_object
from tierhouse.functions.money import assign_aging_bucket
from tierhouse.functions.times import from_utc_ntz, to_utc_ntz


def assert_column_function_results(
    spark,
    column_fn,
    expected: dict,
    inputs_yielding_null: tuple = (),
    data_type: str = "string",
) -> None:
    cases = {**expected, **dict.fromkeys(inputs_yielding_null)}
    input_df = frame(spark, f"value {data_type}", [(value,) for value in cases])
    assert_rows_equal(
        input_df.select("value", column_fn(F.col("value"))), cases.items()
    )


def test_parses_manually_entered_amounts(spark):
    valid_cases = {
        "$12.50": "12.50",
        "1,200": "1200",
        "-3": "-3",
        "(3.005)": "-3.01",
        "0.004" + "9" * 50: "0",
    }
    invalid_inputs = (
        None,
        "1,20",
        "$-3",
        "(3",
        "1e3",
        ".5",
        "5.",
        "١٢",
        "ten",
        "12\n",
        "1" + "0" * 16,
    )
    assert_column_function_results(
        spark,
        text.keyed_amount,
        {value: Decimal(amount) for value, amount in valid_cases.items()},
        invalid_inputs,
    )


def test_parses_manually_entered_dates(spark):
    valid_cases = dict.fromkeys(
        ["2024-02-29", "02/29/2024", "20240229"], date(2024, 2, 29)
    )
    assert_column_function_results(
        spark,
        text.keyed_date,
        valid_cases,
        ("2025-02-29", "13/01/2025", "2025-1-5", "00000101", "2025"),
    )


def test_parses_manually_entered_numbers_and_flags(spark):
    assert_column_function_results(
        spark,
        text.keyed_number,
        {"007": 7, "9" * 18: 10**18 - 1},
        ("1" * 19, "-1", "1.0", "７"),
    )
    assert_column_function_results(
        spark,
        text.keyed_flag,
        {"Y": True, "tRuE": True, "0": False, "No": False},
        ("t", "2", None),
    )


def test_code_normalization_uppercases_and_trims_only_spaces(spark):
    assert_column_function_results(
        spark, text.tidy_code, {" l2100 ": "L2100", "\ta": "\tA"}, ("", "  ", None)
    )


def test_message_signatures(spark):
    expected = {
        " Row 12 of 3 \nat line 9": "Row # of #",
        "\nsecond": "unknown",
        None: "unknown",
    }
    assert_column_function_results(spark, text.message_signature, expected)


def test_infers_narrowest_type_for_each_value(spark):
    examples = {
        "int": ["2147483647", "-2147483648", "+0"],
        "bigint": ["2147483648", "-9223372036854775808"],
        "decimal": ["9223372036854775808"],
        "double": ["-.5", "1E-3", "NaN"],
        "date": ["2024-02-29"],
        "timestamp": ["2025-01-01 23:59:59", "2025-01-01T23:59:59.500Z"],
        "boolean": ["False"],
        "string": [
            None,
            "",
            " 1",
            "1d",
            "-",
            "2025-02-29",
            "2025-01-01 25:00:00",
            "truer",
            "9" * 39,
        ],
    }
    expected = {
        value: type_name for type_name, values in examples.items() for value in values
    }
    assert_column_function_results(
        spark, lambda value: get_narrowest_type(infer_type_mask(value)), expected
    )
    expected |= dict.fromkeys(["NaN", "2025-01-01T23:59:59.500Z"], "string")
    expected |= dict.fromkeys(["9223372036854775808", "9" * 39], "double")
    assert_column_function_results(
        spark,
        lambda value: get_narrowest_type(infer_type_mask(value, plain_only=True)),
        expected,
    )


@pytest.mark.parametrize("delimiter", [",", "|", "\t", "$.", "¦"])
def test_splits_fields_on_any_delimiter_outside_quotes(spark, delimiter):
    examples = {
        "a~~": ["a", "", ""],
        '"a~b"~"c\\"~"': ["a~b", 'c"~'],
        '5" nail~x': ['5" nail', "x"],
        '"cut~': ["cut~"],
    }
    fields_by_line = {
        line.replace("~", delimiter): [
            field.replace("~", delimiter) for field in fields
        ]
        for line, fields in examples.items()
    }

    def split_and_count(line):
        return F.struct(
            split_fields(line, F.lit(delimiter)), count_fields(line, F.lit(delimiter))
        )

    assert_column_function_results(
        spark,
        split_and_count,
        {line: (fields, len(fields)) for line, fields in fields_by_line.items()},
    )


def test_very_long_lines_are_not_truncated(spark):
    field = 'ab\\"' * 50_000
    assert_column_function_results(
        spark,
        lambda line: F.length(split_fields(line, F.lit(","))[1]),
        {f'1,"{field}",2': 150_000},
    )
    assert_column_function_results(
        spark,
        lambda content: F.length(get_first_nonempty_line(content)),
        {f"\r\n\n{field}\r\nrest": 200_000},
        ("", "\n\r\n"),
    )


def test_is_json_object_accepts_only_single_complete_object(spark):
    invalid_inputs = [
        None,
        "",
        "[]",
        "null",
        '{"a": 1',
        '{"a": NaN}',
        "{} x",
        "{},{}",
        '{"a": 1,}',
        "{}]",
    ]
    expected = {
        **dict.fromkeys(["{}", ' {"a": [1, {"b": null}]} '], True),
        **dict.fromkeys(invalid_inputs, False),
    }
    assert_column_function_results(spark, is_json_object, expected)


def test_aging_bucket_bounds_are_inclusive(spark):
    today = F.lit(date(2025, 12, 31))
    expected = {
        0: "not_due",
        1: "days_1_30",
        30: "days_1_30",
        90: "days_61_90",
        91: "over_90",
        None: "no_due_date",
    }
    assert_column_function_results(
        spark,
        lambda days: assign_aging_bucket(F.date_sub(today, days), today),
        expected,
        data_type="int",
    )


def test_timestamp_ntz_round_trips_in_non_utc_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 7),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        expected = dict(zip(timestamps, timestamps))
        assert_column_function_results(
            spark,
            lambda ts: to_utc_ntz(from_utc_ntz(ts)),
            expected,
            data_type="timestamp_ntz",
        )
