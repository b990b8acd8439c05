"""Cleanse string columns and cast inferred types to a declared schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from tierhouse.functions.columns import (
    column,
    with_column_evaluated_once,
    concat_matching_names,
)
from tierhouse.functions.inference import (
    AS_WRITTEN,
    RESCUED,
    SPARK_TYPES,
    to_canonical_string,
    try_cast_strict,
)
from tierhouse.functions.jsontext import add_case_suffix, extract_json_value
from tierhouse.functions.text import trim_to_null

REJECTED_COLUMNS = "rejected_columns"

_INFERABLE_TYPE_NAMES = {spark_type: name for name, spark_type in SPARK_TYPES.items()}


def cleanse(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Trim all string columns, then apply the given per-column parsers from `functions.text`.

    A non-null value that parses to null is rejected, and its column is listed in `REJECTED_COLUMNS`.
    """
    trimmed = df.withColumns(
        {
            f.name: trim_to_null(f.name)
            for f in df.schema
            if isinstance(f.dataType, StringType)
        }
    )
    temp_names = {name: f"_read_{i}" for i, name in enumerate(parsers)}
    parsed = trimmed.withColumns(
        {temp_names[name]: parser(column(name)) for name, parser in parsers.items()}
    )
    rejected = concat_matching_names(
        {
            name: column(name).isNotNull() & F.isnull(temp_names[name])
            for name in parsers
        }
    )
    return parsed.withColumns(
        {
            REJECTED_COLUMNS: rejected,
            **{name: F.col(temp_names[name]) for name in parsers},
        }
    ).drop(*temp_names.values())


def rejection_count(column_name: str) -> Column:
    """Return an aggregate that counts a column's rejected values in the output of `cleanse`."""
    return F.count_if(F.find_in_set(F.lit(column_name), F.col(REJECTED_COLUMNS)) > 0)


def cast_to_declared_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast columns with inferred types to the declared `schema`, as if parsing each value from its original text.

    The result is therefore independent of the inferred types. Invalid values and missing columns become null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    target_schema = StructType.fromDDL(schema)
    raw_columns = [name for name in (RESCUED, AS_WRITTEN) if name in source_types]
    for name in raw_columns:
        raw_values = F.from_json(name, "map<string,string>")
        df = with_column_evaluated_once(
            df, name, F.transform_keys(raw_values, lambda key, _: F.lower(key))
        )

    def cast_column(name: str, target_type: DataType) -> Column:
        if name not in source_types:
            return F.lit(None).cast(target_type)
        is_same_type = source_types[name] == target_type
        type_name = _INFERABLE_TYPE_NAMES.get(target_type.simpleString())
        canonical_text = (
            F.lit(None).cast("string")
            if is_same_type
            else to_canonical_string(column(name), source_types[name])
        )
        text = F.coalesce(
            *(
                F.try_element_at(raw_column, F.lit(name.lower()))
                for raw_column in raw_columns
            ),
            canonical_text,
        )
        value = (
            try_cast_strict(text, type_name)
            if type_name
            else text.try_cast(target_type)
        )
        return F.coalesce(column(name), value) if is_same_type else value

    return df.select(
        *(
            cast_column(field.name, field.dataType).alias(field.name)
            for field in target_schema
        )
    )


def json_field(df: DataFrame, path: str, data_type: str) -> Column:
    """Extract the value at a dotted `path` from data inferred from JSON, or null if missing or of another JSON type.

    `data_type` is a scalar type, or "array" for an array of any element type.
    """
    target_type = DataType.fromDDL(
        "array<variant>" if data_type == "array" else data_type
    )
    value = None
    source_type = df.schema
    segments = path.split(".")
    while (
        segments
        and isinstance(source_type, StructType)
        and (
            names := {segments[0], add_case_suffix(segments[0])} & {*source_type.names}
        )
    ):
        segment, segments = min(names), segments[1:]
        value = column(segment) if value is None else value[segment]
        source_type = source_type[segment].dataType
    if isinstance(source_type, VariantType):
        return extract_json_value(
            value, target_type.simpleString(), ".".join(["$", *segments])
        )
    if not segments and (
        source_type == target_type
        or isinstance(source_type, ArrayType)
        and isinstance(target_type, ArrayType)
    ):
        return value
    if (
        not segments
        and isinstance(source_type, NumericType)
        and isinstance(target_type, NumericType)
    ):
        return _cast_numeric(value, source_type, target_type)
    return F.lit(None).cast(target_type)


def _cast_numeric(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    converted = value.try_cast(target_type)
    may_truncate = isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    )
    return F.when(converted == value, converted) if may_truncate else converted
