"""Read CSV files that have no declared schema into string columns.

Spark's schema inference takes the column names from one file and applies them to all files by position, which silently
misaligns columns when a supplier reorders them. This module maps fields to columns using each file's own header.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierhouse.errors import SourceReadError
from tierhouse.functions.columns import with_column_evaluated_once, quoted
from tierhouse.functions.delimited import (
    count_fields,
    get_first_nonempty_line,
    split_fields,
)
from tierhouse.operators.joins import lookup
from tierhouse.scratch import save
from tierhouse.sources.archive import numbered_lines
from tierhouse.sources.files import (
    IS_FIRST_SPLIT,
    SOURCE_FILE,
    file_path,
    partition_columns,
)

# Column names that have a special meaning in a read schema.
_RESERVED_COLUMNS = {"_metadata", "_corrupt_record", SOURCE_FILE}

# Derive column names from a header's `_fields`. Empty and duplicate names get a position-based name.
_NAME_AVAILABLE_SQL = f"lower({{0}}) != '{SOURCE_FILE}' AND NOT exists(names, taken -> lower(taken) = lower({{0}}))"
_COLUMN_NAMES_SQL = f"""aggregate(
    transform(_fields, (field, place) -> if(field = '', '_c' || place, field)),
    CAST(array() AS array<string>),
    (names, name) -> array_append(names, if({_NAME_AVAILABLE_SQL.format("name")}, name, filter(
        transform(sequence(1, size(names) + 1), times -> name || repeat(string(size(names)), times)),
        other -> {_NAME_AVAILABLE_SQL.format("other")})[0])))"""


def parse_archived_csv(files: DataFrame, separator: str, has_header: bool) -> DataFrame:
    """Parse archived CSV files into string columns plus `SOURCE_FILE`."""
    files = files.select(
        F.col("file_path").alias(SOURCE_FILE),
        get_first_nonempty_line("file_text").alias("_header"),
        "file_text",
    )
    if has_header:
        files = _with_column_names(files, separator)
        layout = _HeaderLayout.of_headers(files)
        files = files.withColumn("_places", layout.places())
    else:
        layout = _HeaderLayout.of_positions(numbered_lines(files), separator)
    schema = ", ".join(f"{name} string" for name in layout.fields)
    record = F.from_csv("raw_line", schema, {"sep": separator})
    records = with_column_evaluated_once(
        numbered_lines(files, has_header), "_record", record
    )
    return layout.by_name(records.select("*", "_record.*"))


def read_csv_files(
    lines: DataFrame, paths: list[str], options: Mapping[str, str]
) -> DataFrame:
    """Read the CSV files at `paths` into string columns plus `SOURCE_FILE`.

    The column layout comes from the files' raw `lines`. Spark's CSV reader does the parsing and splits large files.
    """
    if options["header"] == "true":
        first_split_lines = lines.where(f"{IS_FIRST_SPLIT} AND trim(raw_line) != ''")
        first_split_lines = first_split_lines.withColumn(
            "_order", F.monotonically_increasing_id()
        )
        headers = first_split_lines.groupBy(SOURCE_FILE).agg(
            F.min_by("raw_line", "_order").alias("_header")
        )
        headers = _with_column_names(headers, options["sep"])
        layout = _HeaderLayout.of_headers(headers)
    else:
        headers = None
        layout = _HeaderLayout.of_positions(lines, options["sep"])

    def read_as_strings(names: Iterable[str]) -> DataFrame:
        schema = StructType([StructField(name, StringType()) for name in names])
        return lines.sparkSession.read.load(paths, "csv", schema, **options).withColumn(
            SOURCE_FILE, file_path()
        )

    partition_cols = partition_columns(lines)
    if (
        layout.uniform
        and layout.names
        and not {*map(str.lower, layout.names)}
        & {*map(str.lower, partition_cols), *_RESERVED_COLUMNS}
    ):
        return read_as_strings(layout.names)
    records = read_as_strings(layout.fields)
    if not layout.uniform:
        records = lookup(
            records,
            save(headers.select(SOURCE_FILE, layout.places())).rows,
            [SOURCE_FILE],
        )
    return layout.by_name(records, partition_cols)


def read_csv_with_shared_header(
    spark: SparkSession, paths: list[str], options: Mapping[str, str]
) -> DataFrame:
    """Read CSV like `read_csv_files`, but skip the header scan. Actions on the result fail if the headers differ."""
    df = spark.read.load(
        paths, "csv", **{**options, "enforceSchema": "false", "columnPruning": "false"}
    )
    if not _RESERVED_COLUMNS.isdisjoint(map(str.lower, df.columns)):
        raise SourceReadError("The header holds a reserved name")
    return df.withColumn(SOURCE_FILE, file_path())


@dataclass(frozen=True)
class _HeaderLayout:
    """Combined column layout of a set of CSV files.

    `names` is the union of their column names and `width` is the maximum field count. `uniform` is true if every
    file has all of these columns in the same order.
    """

    names: Sequence[str]
    width: int
    uniform: bool

    @classmethod
    def of_headers(cls, files: DataFrame) -> _HeaderLayout:
        """Infer the layout from headers. Collects one row per column name, however many distinct headers exist."""
        header_columns = files.select(
            "_header", F.posexplode("_names").alias("place", "name")
        )
        agg_exprs = (
            F.min(F.struct("_header", "place", "name")),
            F.min("place"),
            F.max("place"),
            F.count("*"),
        )
        stats = sorted(
            row[1:]
            for row in header_columns.groupBy(F.lower("name")).agg(*agg_exprs).collect()
        )
        uniform = all(
            min_pos == max_pos and file_count == stats[0][3]
            for _, min_pos, max_pos, file_count in stats
        )
        return cls(
            [first.name for first, *_ in stats],
            max((max_pos + 1 for _, _, max_pos, _ in stats), default=0),
            uniform,
        )

    @classmethod
    def of_positions(cls, lines: DataFrame, separator: str) -> _HeaderLayout:
        """Infer a positional layout for headerless files from the maximum field count of any line."""
        (width,) = lines.select(
            F.zeroifnull(F.max(count_fields(F.col("raw_line"), F.lit(separator))))
        ).first()
        return cls([f"_c{pos}" for pos in range(width)], width, True)

    @property
    def fields(self) -> list[str]:
        return [f"_field_{pos}" for pos in range(self.width or 1)]

    def places(self) -> Column:
        """Return each column's zero-based position in a file's `_names`, or -1 if it is missing."""
        header_names = F.transform("_names", F.lower)
        target_names = F.lit(list(self.names)).cast("array<string>")
        return F.transform(
            target_names,
            lambda name: F.array_position(header_names, F.lower(name)).cast("int") - 1,
        ).alias("_places")

    def by_name(
        self, records: DataFrame, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Map positional fields to named columns. As in Spark, partition columns take precedence on a name conflict."""
        records = (
            records
            if self.uniform
            else with_column_evaluated_once(records, "_values", F.array(*self.fields))
        )
        value_template = "_field_{}" if self.uniform else "get(_values, _places[{}])"
        data_cols = (
            (pos, name)
            for pos, name in enumerate(self.names)
            if name.lower() not in map(str.lower, partition_cols)
        )
        select_exprs = (
            f"{value_template.format(pos)} AS {quoted(name)}" for pos, name in data_cols
        )
        return records.selectExpr(
            *select_exprs, *map(quoted, partition_cols), SOURCE_FILE
        )


def _with_column_names(files: DataFrame, separator: str) -> DataFrame:
    parsed_headers = files.withColumn(
        "_fields", split_fields(F.col("_header"), F.lit(separator))
    )
    return with_column_evaluated_once(
        parsed_headers, "_names", F.expr(_COLUMN_NAMES_SQL)
    ).drop("_fields")
