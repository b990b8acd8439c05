"""Strict JSON parsing: reject malformed objects and extract values without coercion between JSON types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tierhouse.functions.columns import column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = "_end_of_text"

# The variant types that each Spark type accepts.
_NUMERIC_TYPE_PATTERN = "BIGINT|DECIMAL|DOUBLE"
_ACCEPTED_VARIANT_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "array": "ARRAY",
}


def parse_json_object(
    text: str | Column, schema: StructType, output_schema: StructType | None = None
) -> Column:
    """Parse `text` into a struct, returning null unless it is exactly one valid JSON object matching `schema`.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with a sentinel as the second element, and is valid only if the parser reaches the sentinel. `output_schema` is
    the same schema with the field names to use in the result.
    """
    wrapped_json = F.concat(
        F.lit("["), column(text), F.lit(f',{{"{_END_SENTINEL}":true}}]')
    )
    parsed = F.from_json(
        wrapped_json,
        ArrayType(StructType([*schema]).add(_END_SENTINEL, "boolean")),
        STRICT_JSON_OPTIONS,
    )
    if output_schema not in (None, schema):
        parsed = parsed.cast(
            ArrayType(StructType([*output_schema]).add(_END_SENTINEL, "boolean"))
        )
    valid_pairs = F.filter(
        F.array(parsed),
        lambda pair: (F.array_size(pair) == 2) & F.get(pair, 1)[_END_SENTINEL],
    )
    return F.get(F.get(valid_pairs, 0), 0)


def add_case_suffix(key: str) -> str:
    """Disambiguate keys that differ only by case with a hex bitmask of uppercase positions: Note becomes Note~1."""
    return f"{key}~{sum(1 << index for index, char in enumerate(key) if char != char.lower()):x}"


def is_json_object(text: str | Column) -> Column:
    """Return whether `text` is exactly one valid JSON object; false for null."""
    return parse_json_object(text, StructType()).isNotNull()


def extract_json_value(variant: Column, data_type: str, path: str = "$") -> Column:
    """Extract the value at `path` as `data_type`, or null if it is missing, null or a different JSON type."""
    value = variant if path == "$" else F.try_variant_get(variant, path, "variant")
    type_pattern = _ACCEPTED_VARIANT_TYPES.get(
        data_type.partition("<")[0], _NUMERIC_TYPE_PATTERN
    )
    return F.when(
        F.schema_of_variant(value).rlike(rf"\A(?:{type_pattern})"),
        F.try_variant_get(value, "$", data_type),
    )
