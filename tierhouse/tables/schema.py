"""Schema evolution: find a common schema for a table's existing data and an incoming load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tierhouse.errors import SchemaConflictError

# The decimal precision required by each integral type.
_INTEGER_PRECISION = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


def widen_type(stored: DataType, incoming: DataType, path: str = "") -> DataType:
    """Merge two types, adding new columns (including nested fields) and widening numeric and date types.

    String columns accept any scalar except binary and variant. A column with no values yet is void and adopts the
    first incoming type. Names match case-insensitively, as in Spark. Any other difference raises
    `SchemaConflictError`, as do numeric types with no lossless common type, such as bigint and double.
    """
    match stored, incoming:
        case StructType(), StructType():
            merged_fields = {
                field.name.lower(): (field.name, field.dataType) for field in stored
            }
            for field in incoming:
                name, stored_type = merged_fields.get(
                    field.name.lower(), (field.name, field.dataType)
                )
                merged_fields[name.lower()] = (
                    name,
                    widen_type(
                        stored_type, field.dataType, f"{path}.{name}".lstrip(".")
                    ),
                )
            return StructType(
                [
                    StructField(name, data_type)
                    for name, data_type in merged_fields.values()
                ]
            )
        case ArrayType(), ArrayType():
            return ArrayType(widen_type(stored.elementType, incoming.elementType, path))
        case MapType(), MapType() if stored.keyType == incoming.keyType:
            return MapType(
                stored.keyType, widen_type(stored.valueType, incoming.valueType, path)
            )
        case NullType(), _ if incoming != stored:
            return widen_type(incoming, incoming, path)
        case _ if stored == incoming or isinstance(incoming, NullType):
            return stored
        case IntegralType(), IntegralType():
            return max(stored, incoming, key=_digit_counts)
        case (IntegralType() | DecimalType()), (IntegralType() | DecimalType()):
            integer_digits, scale = map(
                max, _digit_counts(stored), _digit_counts(incoming)
            )
            if integer_digits + scale <= 38:
                return DecimalType(integer_digits + scale, scale)
        case NumericType(), NumericType() if _fits_double(stored) and _fits_double(
            incoming
        ):
            return DoubleType()
        case DateType(), (TimestampNTZType() | TimestampType()):
            return incoming
        case (TimestampNTZType() | TimestampType()), DateType():
            return stored
        case StringType(), AtomicType() if not isinstance(
            incoming, (BinaryType, VariantType)
        ):
            return stored
    raise SchemaConflictError(
        f"Column {path} is stored as {stored.simpleString()} but arrives as {incoming.simpleString()}"
    )


def as_nullable(schema: StructType) -> StructType:
    """Return `schema` with every column and nested field nullable, as tables store it."""
    return widen_type(schema, schema)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to an equal or wider `schema`, filling missing columns and nested fields with null."""
    return df if df.schema.simpleString() == schema.simpleString() else df.to(schema)


def _fits_double(number: NumericType) -> bool:
    return (
        not isinstance(number, (IntegralType, DecimalType))
        or sum(_digit_counts(number)) <= 15
    )


def _digit_counts(number: IntegralType | DecimalType) -> tuple[int, int]:
    """Return the number of digits before and after the decimal point."""
    if isinstance(number, DecimalType):
        return number.precision - number.scale, number.scale
    return _INTEGER_PRECISION[number.simpleString()], 0
