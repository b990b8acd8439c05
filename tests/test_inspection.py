"""Test inspection reports on an archived landing zone. The malformed lines in this module are synthetic test data."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import assert_rows_equal, frame
from tierhouse.sources import inspection

SOURCES = [
    ("named", "in/named/", "csv", "", None, True),
    ("plain", "in/plain/", "csv", "|", False, None),
    ("nested", "in/plain/json/", "json", None, True, True),
]


@pytest.fixture
def inspect(spark):
    """Provide a function that runs a report on the given files, listed in arrival order."""
    base_schema = "source_id string, source_path string, file_format string, delimiter string, header boolean"
    sources_df = frame(
        spark,
        f"{base_schema}, is_active boolean, load_type string",
        [(*row, "full") for row in SOURCES],
    )

    def run_report(report_fn, file_contents: dict[str, str]):
        files = [
            (f"in/{path}", datetime(2025, 1, day), text)
            for day, (path, text) in enumerate(file_contents.items(), 1)
        ]
        return report_fn(
            frame(
                spark,
                "file_path string, landed_at timestamp_ntz, file_text string",
                files,
            ),
            sources_df,
        )

    return run_report


def test_infers_columns_from_first_line_of_each_file(inspect):
    file_contents = {
        "plain/z": "\n1\n2|surplus",
        "plain/a": "3|4\n5|6|surplus",
        "named/1": "id,idle\n1.5,,x",
        "named/2": "",
    }
    expected = [
        ("plain", "_c0", "int", "in/plain/z", 1),
        ("plain", "_c1", "int", "in/plain/a", 2),
        ("named", "id", "double", "in/named/1", 1),
        ("named", "idle", "string", "in/named/1", 2),
    ]
    assert_rows_equal(inspect(inspection.inferred_columns, file_contents), expected)


def test_header_drift_compares_each_header_with_previous_header(inspect):
    file_contents = {
        "named/3": "a,b,a\r\n1,2,3",
        "named/2": "\r\n",
        "named/1": '"b,c",a',
        "plain/1": "a",
        "plain/2": "b",
    }
    changes = [
        ("a", "moved", 1, 2),
        ("b", "removed", 2, None),
        ("b,c", "added", None, 1),
    ]
    expected = [("named", "in/named/1", *change, "in/named/3") for change in changes]
    assert_rows_equal(inspect(inspection.header_drift, file_contents), expected)


def test_malformed_line_numbers_count_empty_lines(inspect):
    file_contents = {
        "named/1": 'a,b\r\n\r\n1\r\n"1,2",3\r\n',
        "plain/1": "1|2|3\n1|2\n1|2|3\n1|2",
        "plain/json/1": "{}\n[]",
    }
    expected = [
        ("named", 3, "too_few_fields", "1"),
        ("plain", 1, "too_many_fields", "1|2|3"),
        ("plain", 3, "too_many_fields", "1|2|3"),
        ("nested", 2, "invalid_json", "[]"),
    ]
    assert_rows_equal(
        inspect(inspection.malformed_lines, file_contents).drop("file_path"), expected
    )


def test_manifest_matches_longest_path_prefix_and_flags_duplicates_per_directory(
    inspect,
):
    file_contents = {
        "plain/b": "é\r\n\r\n",
        "plain/a": "é\r\n\r\n",
        "plain/json/a": "é\r\n\r\n",
        "Plain/a": "",
    }
    expected = [
        ("in/plain/b", "plain", "inactive", 6, 1, None),
        ("in/plain/a", "plain", "inactive", 6, 1, "in/plain/b"),
        ("in/plain/json/a", "nested", "active", 6, 1, None),
        ("in/Plain/a", None, "unregistered", 0, 0, None),
    ]
    assert_rows_equal(
        inspect(inspection.manifest, file_contents).drop("landed_at"), expected
    )
