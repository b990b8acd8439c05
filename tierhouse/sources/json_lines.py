"""Schema inference and parsing for JSON Lines sources that have no declared schema."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from tierhouse.functions.columns import with_column_evaluated_once, quoted
from tierhouse.functions.jsontext import add_case_suffix, parse_json_object
from tierhouse.sources.files import SOURCE_FILE, partition_columns

CORRUPT_RECORD = "_corrupt_record"

# Matches the start of a number long enough to lose precision (trailing digits or cents) as a double.
_LONG_NUMBER_PATTERN = r"[:,\[]\s*-?[0-9]{14}"

# Matches uppercase letters outside Unicode escapes and numeric exponents. The marker is a Unicode noncharacter,
# so it should never appear in the input.
_UPPERCASE_PATTERN = r"\p{Lu}(?<!\\u\p{XDigit}{1,4})(?!(?<=[0-9]E)[-+0-9])"
_UPPERCASE_MARKER = "\ufdd0"


def parse_json_lines(lines: DataFrame, known_schema: StructType) -> DataFrame:
    """Parse each `raw_line` using a single schema inferred from all lines, preserving nested structures.

    Keys with mixed value types become variant columns, which preserve each value's type. Fractional numbers are read
    as doubles unless the input contains long numbers, in which case they are kept exact. Keys that differ only in
    case get separate columns; see `add_case_suffix`. A line that is not a single valid JSON object produces nulls,
    with its raw text in `CORRUPT_RECORD`. Fields with no values fall back to their type in `known_schema`.
    """
    inferred_schema, has_long_numbers = _infer_schema(
        lines.where(F.col("raw_line").rlike(r"\A\s*\{")).select("raw_line")
    )
    storage_schema = (
        _resolve_storage_type(inferred_schema, known_schema, has_long_numbers)
        if inferred_schema.fields
        else inferred_schema
    )
    json_schema = _restore_json_keys(storage_schema)

    parsed = with_column_evaluated_once(
        lines, "_record", parse_json_object("raw_line", json_schema, storage_schema)
    )
    passthrough_cols = [*partition_columns(lines), SOURCE_FILE]
    data_cols = (
        F.col("_record")[name].alias(name)
        for name in storage_schema.names
        if name not in (CORRUPT_RECORD, *passthrough_cols)
    )
    corrupt_record = F.when(F.isnull("_record"), F.col("raw_line")).alias(
        CORRUPT_RECORD
    )
    return parsed.select(*data_cols, corrupt_record, *map(quoted, passthrough_cols))


def _infer_schema(lines: DataFrame) -> tuple[StructType, bool]:
    """Return the inferred schema and whether the input contains long numbers.

    Uppercase letters are marked during inference because Spark would otherwise merge keys that differ only in case.
    """
    line = F.col("raw_line")
    unescaped = F.when(
        line.contains(r"\u"), F.to_json(F.try_parse_json(line))
    ).otherwise(line)
    marked_variant = F.try_parse_json(
        F.regexp_replace(unescaped, _UPPERCASE_PATTERN, f"{_UPPERCASE_MARKER}$0")
    )
    variant_schema, has_long_numbers = lines.select(
        F.schema_of_variant_agg(marked_variant),
        F.bool_or(line.rlike(_LONG_NUMBER_PATTERN)),
    ).first()
    ddl = re.sub(
        r"`(?:[^`]|``)*`|(OBJECT<)",
        lambda match: "STRUCT<" if match[1] else match[0],
        variant_schema,
    )
    inferred_type = DataType.fromDDL(ddl.replace(_UPPERCASE_MARKER, ""))
    return (
        inferred_type if isinstance(inferred_type, StructType) else StructType()
    ), bool(has_long_numbers)


def _resolve_storage_type(
    inferred_type: DataType, known_type: DataType | None, has_long_numbers: bool
) -> DataType:
    """Resolve the storage type, falling back to `known_type` for nulls and empty objects."""
    match inferred_type:
        case _ if isinstance(known_type, VariantType):
            return known_type
        case StructType() if inferred_type.fields:
            field_types = (
                {field.name: field.dataType for field in known_type}
                if isinstance(known_type, StructType)
                else {}
            )
            named_fields = zip(
                _resolve_column_names(inferred_type.names, list(field_types)),
                inferred_type,
            )
            return StructType(
                [
                    StructField(
                        n,
                        _resolve_storage_type(
                            f.dataType, field_types.get(n), has_long_numbers
                        ),
                    )
                    for n, f in named_fields
                ]
            )
        case StructType():
            return known_type if isinstance(known_type, StructType) else VariantType()
        case NullType():
            return known_type or inferred_type
        case ArrayType():
            return ArrayType(
                _resolve_storage_type(
                    inferred_type.elementType,
                    getattr(known_type, "elementType", None),
                    has_long_numbers,
                )
            )
        case DoubleType() if has_long_numbers and known_type in (None, NullType()):
            return VariantType()
        case DecimalType() if not has_long_numbers and not isinstance(
            known_type, (LongType, DecimalType)
        ):
            return DoubleType()
        case LongType() if not has_long_numbers and isinstance(known_type, DoubleType):
            return known_type
    return inferred_type


def _resolve_column_names(keys: Sequence[str], known_names: Sequence[str]) -> list[str]:
    """Add a suffix to keys that collide case-insensitively.

    An existing column keeps its name. Otherwise, the key that sorts last does, which favors lowercase.
    """
    canonical_names = {name.lower(): name for name in [*sorted(keys), *known_names]}
    return [
        key if canonical_names[key.lower()] == key else add_case_suffix(key)
        for key in keys
    ]


def _restore_json_keys(data_type: DataType) -> DataType:
    """Recursively strip case suffixes from field names to restore the original JSON keys."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_restore_json_keys(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    keys = (
        key if add_case_suffix(key := name.rpartition("~")[0]) == name else name
        for name in data_type.names
    )
    return StructType(
        [
            StructField(key, _restore_json_keys(field.dataType))
            for key, field in zip(keys, data_type)
        ]
    )
