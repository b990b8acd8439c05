"""Write a DataFrame as source files, using the format and path in the source's control row.

Used to replay recorded data, for example to seed the landing zone of a new environment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, TimestampNTZType

from tierhouse.control.sources import Source
from tierhouse.functions.columns import column, quoted
from tierhouse.operators.layout import repartition_for_write, repartition_if_small
from tierhouse.sources.reader import TEXT_FORMATS, XML_OPTIONS, readable
from tierhouse.tables.versioned import VersionedTable

DELIVERY = "delivery"

# Reader options for a lossless CSV round trip. Combine them with the options returned by `deliver`.
LOSSLESS_CSV_OPTIONS = {"lineSep": "\n"}
# As above, but also distinguishes empty strings (written as "") from nulls (written as an empty field).
LOSSLESS_CSV_EMPTY_STRING_OPTIONS = {**LOSSLESS_CSV_OPTIONS, "nullValue": "\x00null"}


def deliver(
    df: DataFrame, source: Source, named_by: str | Column | None = None
) -> dict[str, str]:
    """Append `df` to the source path, partitioned as `delivery=<value>` by the `named_by` column if given.

    Returns the reader options needed to read the files back: multiLine if any CSV value contains a line break.
    """
    file_format = source.file_format.lower()
    if file_format == "delta":
        VersionedTable(df.sparkSession, source.source_path).append(df)
        return {}
    if named_by is not None:
        df = repartition_for_write(df.withColumn(DELIVERY, column(named_by)), DELIVERY)
    elif file_format in TEXT_FORMATS:
        df = repartition_if_small(df)
    if file_format in TEXT_FORMATS:
        timestamp_cols = (
            field.name
            for field in df.schema
            if isinstance(field.dataType, TimestampNTZType)
        )
        df = df.withColumns(
            {name: column(name).cast("string") for name in timestamp_cols}
        )
    options = {"ignoreNullFields": False}
    observation = None
    if file_format == "xml":
        blank_as_null = {
            name: F.when(column(name).rlike(r"(?U)\S"), column(name))
            for name in _string_columns(df)
        }
        df, options = df.withColumns(blank_as_null), XML_OPTIONS
    if file_format == "csv":
        nested_cols = (
            field.name
            for field in df.schema
            if not isinstance(field.dataType, AtomicType)
        )
        df, observation = (
            df.withColumns({name: F.to_json(column(name)) for name in nested_cols}),
            Observation(),
        )
        row_text = F.concat_ws("", *map(quoted, _string_columns(df)))
        df = df.observe(
            observation,
            F.bool_or(row_text.contains("\n") | row_text.contains("\r")).alias(
                "line_breaks"
            ),
        )
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        options = {
            "sep": source.separator,
            "header": source.has_header,
            **whitespace_options,
        }
    with readable(source):
        df.write.save(
            source.source_path,
            file_format,
            "append",
            None if named_by is None else DELIVERY,
            **options,
        )
    return (
        {"multiLine": "true"} if observation and observation.get["line_breaks"] else {}
    )


def _string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]
