"""Cleansing and parsing of manually entered text. Unparseable values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import column

_NUMBER_PATTERN = r"(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]+)(?:\.[0-9]+)?"
_TRUE_VALUES = ("y", "yes", "true", "1")
_FALSE_VALUES = ("n", "no", "false", "0")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_to_null(text: str | Column) -> Column:
    """Trim spaces and convert empty strings to null."""
    return F.nullif(F.trim(column(text)), F.lit(""))


def tidy_code(text: str | Column) -> Column:
    """Normalize a code for comparison by trimming and uppercasing it. Empty strings become null."""
    return F.upper(trim_to_null(text))


def normalize_alphanumeric(text: str | Column) -> Column:
    """Keep only ASCII letters and digits, uppercased. Return null if there are none."""
    return F.nullif(
        F.upper(F.regexp_replace(column(text), "[^A-Za-z0-9]+", "")), F.lit("")
    )


def keyed_number(text: Column) -> Column:
    """Parse an identifier of 1 to 18 ASCII digits as a bigint."""
    return F.when(is_full_match(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def keyed_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd, MM/dd/yyyy or yyyyMMdd format."""
    iso_text = (
        F.when(is_full_match(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}"), text)
        .when(
            is_full_match(text, "[0-9]{2}/[0-9]{2}/[0-9]{4}"),
            F.regexp_replace(text, "(..)/(..)/(....)", "$3-$1-$2"),
        )
        .when(
            is_full_match(text, "[0-9]{8}"),
            F.regexp_replace(text, "(....)(..)(..)", "$1-$2-$3"),
        )
    )
    parsed_date = iso_text.try_cast("date")
    return F.when(F.year(parsed_date) > 0, parsed_date)


def keyed_amount(text: Column) -> Column:
    """Parse an amount such as 12.50, $12.50, 1,200.00, -3 or (3.00), rounding to cents (half away from zero)."""
    normalized = F.translate(text, "()$,", "-")
    truncated = F.regexp_replace(normalized, r"(\.[0-9]{3})[0-9]+", "$1")
    return F.when(
        is_full_match(text, rf"[$-]?{_NUMBER_PATTERN}|\({_NUMBER_PATTERN}\)"),
        truncated.try_cast("decimal(18,2)"),
    )


def keyed_flag(text: Column) -> Column:
    """Parse common yes/no values as a boolean, case-insensitively."""
    normalized = F.lower(text)
    return F.when(normalized.isin(*_TRUE_VALUES), True).when(
        normalized.isin(*_FALSE_VALUES), False
    )


def message_signature(message: str | Column) -> Column:
    """Return a signature for grouping similar messages: the first line, with each number replaced by #."""
    first_line = F.substring_index(column(message), "\n", 1)
    return F.coalesce(
        trim_to_null(F.regexp_replace(first_line, "[0-9]+", "#")), F.lit("unknown")
    )
