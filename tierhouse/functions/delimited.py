"""Parse delimited text when the delimiter and field count are only known per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import column

_QUOTED_CONTENT_PATTERN = r'(?:[^"\\]++|\\.?)*+'


def split_lines(text: str | Column) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return F.split(F.replace(column(text), F.lit("\r\n"), F.lit("\n")), "\n")


def get_first_nonempty_line(text: str | Column) -> Column:
    """Return the first non-empty line, or null if there is none."""
    first_line = F.regexp_extract(
        column(text), r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1
    )
    return F.nullif(first_line, F.lit(""))


def resolve_delimiter(delimiter: str | Column) -> Column:
    """Resolve a control table delimiter, unescaping tabs and defaulting to a comma if it is null or empty."""
    return F.coalesce(
        F.replace(F.nullif(column(delimiter), F.lit("")), F.lit(r"\t"), F.lit("\t")),
        F.lit(","),
    )


def count_fields(line: Column, delimiter: Column) -> Column:
    delimiter_bytes = F.octet_length(line) - F.octet_length(F.replace(line, delimiter))
    unquoted_count = (delimiter_bytes / F.octet_length(delimiter)).cast("int") + 1
    return F.when(
        line.contains('"'), F.array_size(_extract_raw_fields(line, delimiter))
    ).otherwise(unquoted_count)


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into fields. Double-quoted fields may contain the delimiter and backslash-escaped quotes."""
    unquoted = F.transform(_extract_raw_fields(line, delimiter), _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(
        F.split(line, _escape_regex(delimiter))
    )


def _escape_regex(delimiter: Column) -> Column:
    return F.regexp_replace(delimiter, r"\p{Punct}", r"\\$0")


def _extract_raw_fields(line: Column, delimiter: Column) -> Column:
    field_pattern = f'(?s)%1$s((?:"{_QUOTED_CONTENT_PATTERN}"?)*+(?:(?!%1$s).)*+)'
    return F.regexp_extract_all(
        F.concat(delimiter, line),
        F.format_string(field_pattern, _escape_regex(delimiter)),
        1,
    )


def _unquote(field: Column) -> Column:
    content = F.regexp_replace(field, r'(?s)\A"((?:[^"\\]++|\\.?|"(?!\z))*+)"?\z', "$1")
    return F.when(
        field.startswith('"'), F.regexp_replace(content, r'\\(["\\])', "$1")
    ).otherwise(field)
