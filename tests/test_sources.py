"""Tests for reading each source format. The malformed records in this module are synthetic."""

from __future__ import annotations

import gzip
from datetime import date, datetime
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, frame, settings, collect_sorted_values
from tierhouse import SourceReader
from tierhouse.control.sources import Source
from tierhouse.errors import SourceReadError
from tierhouse.operators.cleanse import cast_to_declared_schema, json_field
from tierhouse.sources.delivery import LOSSLESS_CSV_EMPTY_STRING_OPTIONS, deliver

WATERMARK = datetime(2025, 1, 2, 10)


@pytest.fixture(params=["folder", "archive"])
def read_files(request, spark, landing):
    """Return a function that reads the given file contents as a source, from a directory or an archive table."""

    def read(
        *contents: str,
        stored_ddl: str | None = None,
        infer_once: bool = False,
        **config,
    ):
        for index, text in enumerate(contents):
            landing.put(f"feed/{index}.txt", text)
        if request.param == "archive":
            config["source_path"] = "archive:feed/"
        files = [
            (f"feed/{file.name}", WATERMARK, file.read_bytes().decode())
            for file in landing.folder.glob("feed/*")
        ]
        archive_df = frame(
            spark, "file_path string, landed_at timestamp_ntz, file_text string", files
        )
        reader = SourceReader(spark, archive_df, infer_once=infer_once)
        source = Source(**landing.config("feed", **config))
        return reader.read(source, stored_ddl and StructType.fromDDL(stored_ddl)).drop(
            "_source_file"
        )

    return read


def test_csv_schema_inference_picks_narrowest_type(read_files):
    df = read_files(
        "a,b,c,d,e,f,g,h\n1,1,1,2025-01-01,2025-01-01,TRUE,1,\n"
        "-2,3000000000,1e2,2025-12-31,2025-01-01 10:00:00,false,2025-02-30,"
    )
    expected_types = [
        "int",
        "bigint",
        "double",
        "date",
        "timestamp_ntz",
        "boolean",
        "string",
        "void",
    ]
    assert [
        data_type for _, data_type in df.drop("_as_written").dtypes
    ] == expected_types


def test_csv_preserves_iso_timestamps_and_nan(spark, read_files):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        df = read_files(
            "at,rate\n2025-01-02T10:00:00.000Z,NaN\n2025-01-02 10:00:00.5,1"
        )
        assert_rows_equal(
            df.select("at", "rate"),
            [(WATERMARK, float("nan")), (WATERMARK.replace(microsecond=500_000), 1.0)],
        )


def test_csv_preserves_large_integers_and_accepts_escaped_tab_delimiter(read_files):
    assert_rows_equal(
        read_files(f"card\tn\n{10**25 + 1}\t1", delimiter=r"\t"), [(10**25 + 1, 1)]
    )


def test_reads_compressed_files_and_byte_order_marks(spark, landing):
    landing.put("feed/a.csv", "\ufeffid,name", "1,a")
    (landing.folder / "feed/b.csv.gz").write_bytes(gzip.compress(b"name,id\nb,2\n"))
    assert_rows_equal(
        SourceReader(spark).read(Source(**landing.config("feed"))).drop("_source_file"),
        [(1, "a"), (2, "b")],
    )


def test_reads_source_table_with_existing_provenance_column(spark, landing, table):
    table.append(frame(spark, "id int, _source_file string", [(1, "earlier")]))
    table.append(frame(spark, "id bigint", [(2,)]))
    df = SourceReader(spark).read(
        Source(**landing.config("feed", "delta", source_path=table.path))
    )
    assert_rows_equal(
        df.selectExpr("id", "endswith(_source_file, '.parquet')"),
        [(1, True), (2, True)],
    )


def test_csv_fields_are_mapped_by_per_file_header(read_files):
    df = read_files(
        "id,name\r\n1,a\r\n\r\n2,b\r", "\nname,note,id\nc,new,3", "id,name", ""
    )
    assert_rows_equal(
        df.select("id", "name", "note"),
        [(1, "a", None), (2, "b", None), (3, "c", "new")],
    )


def test_csv_keeps_quoted_and_ragged_rows(read_files):
    df = read_files(
        'id;text;n\n1;"a;\\"b\\"";2\n2; é \n3;x;4;surplus\n4;;', delimiter=";"
    )
    assert_rows_equal(
        df, [(1, 'a;"b"', 2), (2, " é ", None), (3, "x", 4), (4, None, None)]
    )


def test_headerless_csv_takes_column_count_from_widest_row(read_files):
    df = read_files("1|a\n2|b|true", delimiter="|", header=False)
    assert df.columns == ["_c0", "_c1", "_c2"]
    assert_rows_equal(df, [(1, "a", None), (2, "b", True)])


def test_null_header_option_defaults_to_true_and_irregularly_named_columns_are_kept(
    read_files,
):
    assert read_files("a.b,,x y,x y\n1,2,3,4", header=None, delimiter="").columns == [
        "a.b",
        "_c1",
        "x y",
        "x y3",
    ]


def test_leading_zeros_are_preserved_in_existing_and_new_columns(read_files):
    df = read_files(
        "code,n,new\n007,007,007\n1.50,1,1", stored_ddl="code string, n int"
    )
    assert_rows_equal(df, [("007", 7, "007", '{"n":"007"}'), ("1.50", 1, "1", None)])


def test_type_mismatches_in_existing_column_are_rescued(read_files):
    df = read_files("id,n\n1,5\n2,n/a\n3,2.5", stored_ddl="id int, n int")
    assert_rows_equal(df, [(1, 5.0, None), (2, None, '{"n":"n/a"}'), (3, 2.5, None)])


def test_type_mismatches_are_rescued_when_all_values_are_invalid(read_files):
    assert_rows_equal(
        read_files("n\nn/a\nx", stored_ddl="n int"),
        [(None, '{"n":"n/a"}'), (None, '{"n":"x"}')],
    )


def test_declared_columns_are_cast_from_raw_text(read_files):
    raw_rows = [
        ("00123", "1.10", "TRUE", "2025-01-01 00:00:00", "12345678", "NaN"),
        ("7", "+2", "false", "2025-01-02", "0.5", "1e3"),
    ]
    df = read_files(
        *(
            f"a,b,c,d,e,f,id\n{','.join(row)},{n}"
            for row, n in zip(raw_rows, (2**53 + 1, 2.5))
        )
    )
    typed_df = cast_to_declared_schema(
        df, "a string, b string, c string, d string, e string, f string, id bigint"
    )
    assert_rows_equal(typed_df, [(*raw_rows[0], 2**53 + 1), (*raw_rows[1], None)])


def test_reads_csv_files_with_many_distinct_headers(spark, landing):
    headers = map(",".join, permutations("abcdefg"))
    files = [
        (f"f/{header}", WATERMARK, f"{header}\n{header.upper()}") for header in headers
    ]
    archive_df = frame(
        spark, "file_path string, landed_at timestamp_ntz, file_text string", files
    )
    df = SourceReader(spark, archive_df).read(
        Source(**landing.config("feed", source_path="archive:f/"))
    )
    assert_rows_equal(df.groupBy(*"abcdefg").count(), [(*"ABCDEFG", 5040)])


@pytest.mark.parametrize(
    ("file_format", "old", "new"),
    [
        ("csv", "day,id\n2025-01-01,x", "day,id\n2025-01-03,2"),
        ("csv", "day,id\n2025-01-01,x", "id,day\n2,2025-01-03"),
        ("json", '{"day": "2025-01-01", "id": "x"}', '{"day": "2025-01-03", "id": 2}'),
    ],
)
def test_schema_inference_ignores_rows_before_watermark(
    spark, landing, file_format, old, new
):
    landing.put("feed/old.txt", old)
    landing.put("feed/new.txt", new)
    df = SourceReader(spark).read(
        Source(**landing.config("feed", file_format, "DAY")), after=WATERMARK
    )
    assert collect_sorted_values(df, "id") == [2]
    assert not any(str(landing.folder) in file for file in df.inputFiles())


def test_xml_round_trip_preserves_precision_whitespace_and_markup(spark, landing):
    schema = "id bigint, text string, amount decimal(18,2)"
    source = Source(**landing.config("feed", "xml"))
    rows = [
        (2**53 + 1, " <é> & ]]> ", Decimal("9999999999999999.99")),
        (None, "007", Decimal("1.10")),
        (2, None, None),
    ]
    deliver(frame(spark, schema, rows), source)
    assert_rows_equal(
        cast_to_declared_schema(SourceReader(spark).read(source), schema), rows
    )


def test_infer_once_keeps_stored_types_and_allows_new_columns(read_files):
    df = read_files(
        "id,n,new\n3000000000,x,true\n2,2.5,",
        stored_ddl="id int, n int",
        infer_once=True,
    )
    assert df.dtypes[:3] == [("id", "bigint"), ("n", "bigint"), ("new", "boolean")]
    assert_rows_equal(
        df.drop("_as_written"),
        [(3_000_000_000, None, True, '{"n":"x"}'), (2, None, None, '{"n":"2.5"}')],
    )


def test_large_csv_is_split_into_partitions_sharing_one_header(spark, landing):
    landing.put("feed/large.csv", "id,square", *(f"{n},{n * n}" for n in range(500)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        df = SourceReader(spark).read(Source(**landing.config("feed")))
        assert df.selectExpr("spark_partition_id()").distinct().count() > 1
        assert_rows_equal(df.select("id", "square"), [(n, n * n) for n in range(500)])


def test_json_merges_schemas_across_files_and_keeps_corrupt_records(read_files):
    corrupt_lines = [
        '{"id": 3',
        "[1]",
        '{"id": 4} trailing',
        "{'id': 5}",
        '{"id": 6}{"id": 7}',
    ]
    df = read_files(
        '{"id": 1, "to": {"a": 1}}',
        '{"id": 2, "to": {"b": [2]}}',
        "\n".join(corrupt_lines),
        file_format="json",
    )
    expected = [
        (1, (1, None), None),
        (2, (None, [2]), None),
        *((None, None, line) for line in corrupt_lines),
    ]
    assert_rows_equal(df, expected)


def test_mixed_type_json_field_preserves_each_value_type(read_files):
    df = read_files('{"v": 1}\n{"v": "2"}\n{"v": {"n": 3}}', file_format="json")
    typed_df = df.select(
        *(
            json_field(df, *field)
            for field in [("v", "bigint"), ("v", "string"), ("v.n", "int")]
        )
    )
    assert_rows_equal(typed_df, [(1, None, None), (None, "2", None), (None, None, 3)])


@pytest.mark.parametrize(
    "line", ['{"ID": 2, "other": 3}', '{"ID": 2}', r'{"\u0049D": 2}']
)
def test_json_keys_are_case_sensitive_across_records(read_files, line):
    df = read_files(f'{line}\n{{"id": 1}}', file_format="json")
    assert_rows_equal(
        df.select(json_field(df, "id", "bigint"), json_field(df, "ID", "bigint")),
        [(1, None), (None, 2)],
    )


def test_json_keys_are_case_sensitive_within_one_object(read_files):
    df = read_files(
        '{"to": [{"note": "a", "Note": 1E2}], "by": {"note": null, "Note": "b"}}',
        file_format="json",
    )
    assert_rows_equal(
        df.select("to.note", "to.`Note~1`", json_field(df, "by.Note", "string")),
        [(["a"], [100.0], "b")],
    )


@pytest.mark.parametrize("other", ["2.5", "25e-1"])
def test_json_bigints_keep_precision_when_mixed_with_floats(read_files, other):
    df = read_files(f'{{"id": {2**53 + 1}}}\n{{"id": {other}}}', file_format="json")
    assert_rows_equal(
        df.select(json_field(df, "id", "bigint")), [(2**53 + 1,), (None,)]
    )


def test_cast_to_declared_schema_nulls_only_invalid_values(read_files):
    df = cast_to_declared_schema(
        read_files("id,day\n1,2025-01-01\n2.5,2025-1"),
        "id bigint, day date, absent boolean",
    )
    assert_rows_equal(df, [(1, date(2025, 1, 1), None), (None, None, None)])


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc", "delta"])
def test_write_read_round_trip_is_lossless(spark, landing, file_format):
    schema = "id bigint, text string, amount decimal(18,2), at timestamp_ntz"
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#é漢",
        "x" * 9000,
    ]
    rows = [
        (n, text, Decimal("9999999999999999.99"), WATERMARK.replace(microsecond=n))
        for n, text in enumerate(texts)
    ]
    source = Source(**landing.config("feed", file_format))
    assert deliver(frame(spark, schema, rows[:5]), source) == {}
    options = {"feed": deliver(frame(spark, schema, rows[5:]), source)}
    reader = SourceReader(
        spark,
        schemas={"feed": schema},
        csv_options=LOSSLESS_CSV_EMPTY_STRING_OPTIONS,
        options=options,
    )
    assert_rows_equal(reader.read(source).select("id", "text", "amount", "at"), rows)


@pytest.mark.parametrize(
    ("file_format", "old", "new"),
    [("csv", "retired\nx", "id\n2"), ("json", '{"retired": "x"}', '{"id": 2}')],
)
def test_partitions_are_discovered_and_pruned_by_watermark(
    spark, landing, file_format, old, new
):
    landing.put("feed/day=2025-01-02/a.txt", old)
    landing.put("feed/day=2025-01-03/a.txt", new)
    df = SourceReader(spark).read(
        Source(**landing.config("feed", file_format, "day")), after=WATERMARK
    )
    assert "retired" not in df.columns
    assert_rows_equal(df.select("id", "day"), [(2, date(2025, 1, 3))])


def test_reads_files_outside_partition_directories(spark, landing):
    for index, path in enumerate(["day=2025-01-02/a.csv", "b.csv", "late/c.csv"]):
        landing.put(f"feed/{path}", "id", str(index))
    assert collect_sorted_values(
        SourceReader(spark).read(Source(**landing.config("feed"))), "id"
    ) == [0, 1, 2]


@pytest.mark.parametrize(
    ("value", "later"),
    [
        ("DATE'2025-01-02'", "DATE'2025-01-03'"),
        (
            "TIMESTAMP_NTZ'2025-01-02 10:00:00'",
            "TIMESTAMP_NTZ'2025-01-02 10:00:00.000001'",
        ),
        ("TIMESTAMP'2025-01-02 10:00:00Z'", "TIMESTAMP'2025-01-02 10:00:01Z'"),
        ("'2025-01-02T11:00:00+01:00'", "'2025-01-02 10:30:00'"),
        ("'soon'", "'2025-01-03'"),
    ],
)
def test_watermark_is_exclusive_and_utc_for_every_column_type(
    spark, landing, value, later
):
    source = Source(**landing.config("feed", "parquet", "AT"))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        deliver(
            spark.sql(f"VALUES (1, {value}), (2, {later}), (3, NULL) AS t(id, at)"),
            source,
        )
        assert collect_sorted_values(
            SourceReader(spark).read(source, after=WATERMARK), "id"
        ) == [2]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "delta", "xlsx"])
def test_rejects_source_with_no_files_or_unsupported_format(
    spark, landing, file_format
):
    (landing.folder / "empty").mkdir(parents=True)
    for name in ("absent", "empty"):
        with pytest.raises(SourceReadError):
            SourceReader(spark).read(Source(**landing.config(name, file_format)))
