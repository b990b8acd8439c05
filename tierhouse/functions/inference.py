"""Infer types from strings as bitmasks that aggregate with `bit_and`, and format typed values back to strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, TimestampNTZType

from tierhouse.functions.text import is_full_match

# JSON columns that preserve raw strings lost in casting: values that failed to cast, and non-canonical values.
RESCUED, AS_WRITTEN = "_rescued", "_as_written"

# Inferable types, narrowest first, mapped to their Spark types.
SPARK_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "decimal": "decimal(38,0)",
    "double": "double",
    "fraction": "decimal(38,18)",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "boolean": "boolean",
    "string": "string",
}
TYPE_BITS = {name: 1 << index for index, name in enumerate(SPARK_TYPES)}

_NUMERIC_TYPES = ("int", "bigint", "decimal", "double", "fraction")

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_BASIC_TIMESTAMP_PATTERN = f"{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
_ISO_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?Z?"
)
_EXCEEDS_DOUBLE_PRECISION_PATTERN = r"[+-]?[0-9]{16,}(?:\.[0-9]*)?"

# The canonical format that `to_canonical_string` produces, regardless of which type above stores the value.
_CANONICAL_PATTERN = (
    r"0|-?[1-9][0-9]*+|(?!.{17})-?(?:0|[1-9][0-9]*+)\.[0-9]*[1-9]|NaN|true|false"
    rf"|{_DATE_PATTERN}(?: (?!00:00:00\z)[0-9:]{{8}}(?:\.[0-9]*[1-9])?)?"
)

# Accepted string format for each type.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _INTEGER_PATTERN,
    "double": f"{_DECIMAL_PATTERN}|NaN",
    "fraction": r"[+-]?[0-9]{0,20}(?:\.[0-9]{0,18})?",
    "date": _DATE_PATTERN,
    "timestamp": f"{_DATE_PATTERN}|{_ISO_TIMESTAMP_PATTERN}",
    "boolean": "(?i)true|false",
    "string": "(?s).+",
}


def _build_type_mask(*names: str) -> int:
    return sum(TYPE_BITS[name] for name in (*names, "string"))


def infer_type_mask(text: Column, plain_only: bool = False) -> Column:
    """Return a bitmask of the types compatible with `text`; null for null or empty input, which fits any type.

    Unless `plain_only` is set, NaN is a double, timestamps may use fractional seconds and ISO 8601 UTC format, and
    numbers with more than 15 integer digits are not inferred as double, to avoid precision loss.

    This runs on every value in a load, so cheap checks on the first character and length come before any regex
    or cast.
    """
    length = F.octet_length(text)
    keyword_mask = F.when(
        length.isin(4, 5) & is_full_match(text, _TYPE_PATTERNS["boolean"]),
        _build_type_mask("boolean"),
    )
    if not plain_only:
        keyword_mask = keyword_mask.when(text == "NaN", _build_type_mask("double"))
    is_date = is_full_match(text, _DATE_PATTERN) & text.try_cast("date").isNotNull()
    is_timestamp = (
        is_full_match(
            text, _BASIC_TIMESTAMP_PATTERN if plain_only else _ISO_TIMESTAMP_PATTERN
        )
        & text.try_cast("timestamp_ntz").isNotNull()
    )
    datetime_mask = F.when(
        length == 10, F.when(is_date, _build_type_mask("date", "timestamp"))
    ).when(is_timestamp, _build_type_mask("timestamp"))
    double_bit = F.when(
        F.lit(plain_only) | ~is_full_match(text, _EXCEEDS_DOUBLE_PRECISION_PATTERN),
        TYPE_BITS["double"],
    ).otherwise(0)
    fractional_bits = double_bit + F.when(
        is_full_match(text, _TYPE_PATTERNS["fraction"]), TYPE_BITS["fraction"]
    ).otherwise(0)
    integer_mask = (
        F.when(
            (length < 10) | text.try_cast("bigint").between(-(2**31), 2**31 - 1),
            _build_type_mask(*_NUMERIC_TYPES),
        )
        .when(length < 16, _build_type_mask(*_NUMERIC_TYPES[1:]))
        .when(
            text.try_cast("bigint").isNotNull(),
            fractional_bits + _build_type_mask("bigint", "decimal"),
        )
        .otherwise(
            _build_type_mask("double")
            if plain_only
            else F.when(length <= 38, fractional_bits + _build_type_mask("decimal"))
        )
    )
    type_mask = (
        F.when(F.ascii(text) > ord("9"), keyword_mask)
        .when(
            (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-"),
            datetime_mask,
        )
        .when(is_full_match(text, _INTEGER_PATTERN), integer_mask)
        .when(
            is_full_match(text, r"-?[0-9]{1,15}\.[0-9]{1,18}"),
            _build_type_mask("double", "fraction"),
        )
        .when(
            is_full_match(text, _DECIMAL_PATTERN), fractional_bits + _build_type_mask()
        )
    )
    return F.when(length > 0, F.coalesce(type_mask, F.lit(_build_type_mask())))


def get_narrowest_type(mask: Column) -> Column:
    """Return the name of the narrowest type in `mask`, defaulting to string for a column with no values."""
    return F.coalesce(
        *(F.when(mask.bitwiseAND(bit) != 0, name) for name, bit in TYPE_BITS.items()),
        F.lit("string"),
    )


def try_cast_strict(text: Column, type_name: str) -> Column:
    """Cast `text` to the given type, or null if invalid. Stricter than Spark's cast, which accepts 2025-1 as a date."""
    return F.when(
        is_full_match(text, _TYPE_PATTERNS[type_name]),
        text.try_cast(SPARK_TYPES[type_name]),
    )


def try_cast_exact(text: Column, type_name: str) -> Column:
    """Cast like `try_cast_strict`, but also return null if casting to double could round the integer digits."""
    parsed = try_cast_strict(text, type_name)
    return (
        F.when(~is_full_match(text, _EXCEEDS_DOUBLE_PRECISION_PATTERN), parsed)
        if type_name == "double"
        else parsed
    )


def is_canonical_string(text: Column) -> Column:
    """Return whether `text` round-trips unchanged through a cast and `to_canonical_string`."""
    return is_full_match(text, _CANONICAL_PATTERN)


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Format a value as a string that is stable under type widening, omitting trailing zeros and a 00:00:00 time."""
    if isinstance(data_type, FractionalType):
        return F.call_function("format_number", value, F.lit("0." + "#" * 18))
    text = value.cast("string")
    return (
        F.regexp_replace(text, r" 00:00:00\z", "")
        if isinstance(data_type, TimestampNTZType)
        else text
    )
