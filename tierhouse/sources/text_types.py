"""Lossless type inference and casting for string columns.

Original strings that cannot be recovered after casting are stored as JSON keyed by column name. `RESCUED` holds values
that do not fit the column's type, and `AS_WRITTEN` holds valid values in non-canonical form, such as 1.10 or TRUE.
These columns are added only when a load needs them.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.functions.columns import column, quoted
from tierhouse.functions.inference import (
    AS_WRITTEN,
    TYPE_BITS,
    RESCUED,
    SPARK_TYPES,
    infer_type_mask,
    is_canonical_string,
    try_cast_exact,
)
from tierhouse.sources.files import SOURCE_FILE

# For each stored type, the inferred types it can be merged with by lossless widening, narrowest first.
_TYPE_WIDENINGS = {
    "int": ("int", "bigint", "decimal", "double", "fraction"),
    "bigint": ("int", "bigint", "decimal", "fraction"),
    "decimal(38,0)": ("int", "bigint", "decimal"),
    "decimal": ("fraction",),
    "double": ("double",),
    "date": ("date", "timestamp"),
    "timestamp_ntz": ("timestamp",),
    "boolean": ("boolean",),
}
# The read type when inference is skipped, for stored types with several widenings. Integers remain integral.
_CANONICAL_TYPES = {
    "int": "bigint",
    "bigint": "bigint",
    "decimal(38,0)": "decimal",
    "date": "timestamp",
}
_NUMERIC_MASK = sum(TYPE_BITS[name] for name in _TYPE_WIDENINGS["int"])


@dataclass
class _ValueProfile:
    """Distinct type masks and formatting flags for a column's values. Frequencies are not tracked."""

    masks: set[int] = field(default_factory=set)
    all_plain: bool = True
    zero_padded: bool = False


def with_inferred_types(
    df: DataFrame, known_schema: StructType, infer_once: bool = False
) -> DataFrame:
    """Cast each string column to the narrowest type that fits its values, or to void if it has none.

    Inference takes a single pass. New columns with zero-padded values such as 007 remain strings. Columns in
    `known_schema` keep their type family: strings remain strings, and incompatible values in numeric, temporal or
    boolean columns are set to null and rescued, however many there are. The exception is when all values belong to
    one other family, such as dates in a numeric column. The column then takes that type, which the target table will
    reject. With `infer_once`, known columns are not profiled.
    """
    known_types = {
        field.name.lower(): field.dataType.simpleString() for field in known_schema
    }
    known_types = {
        name: dtype if dtype in _TYPE_WIDENINGS else dtype.partition("(")[0]
        for name, dtype in known_types.items()
    }
    stored_types = {
        name: known_types.get(name.lower())
        for name, dtype in df.dtypes
        if dtype == "string" and name != SOURCE_FILE
    }
    fixed_types = {
        name: dtype
        for name, dtype in stored_types.items()
        if infer_once and dtype in _TYPE_WIDENINGS
    }
    profiles = _profile_values(
        df,
        [
            name
            for name, dtype in stored_types.items()
            if dtype != "string" and name not in fixed_types
        ],
    )

    target_types = {
        name: _CANONICAL_TYPES.get(dtype, _TYPE_WIDENINGS[dtype][0])
        for name, dtype in fixed_types.items()
    }
    target_types |= {
        name: _choose_type(profile, stored_types[name])
        for name, profile in profiles.items()
        if profile.masks
    }
    cast_cols = {name: F.lit(None) for name in profiles if name not in target_types}
    preserve_conditions: dict[str, dict[str, Column]] = {RESCUED: {}, AS_WRITTEN: {}}
    for name, dtype in target_types.items():
        value = column(name)
        if name in fixed_types or not all(
            mask & TYPE_BITS[dtype] for mask in profiles[name].masks
        ):
            cast_cols[name] = try_cast_exact(value, dtype)
            preserve_conditions[RESCUED][name] = cast_cols[name].isNull() & (
                value != ""
            )
        else:
            cast_cols[name] = value.try_cast(SPARK_TYPES[dtype])
        if dtype != "string" and (name in fixed_types or not profiles[name].all_plain):
            preserve_conditions[AS_WRITTEN][name] = (
                ~is_canonical_string(value) & cast_cols[name].isNotNull()
            )
    return df.withColumns(
        cast_cols
        | {
            name: _matching_values_json(conditions)
            for name, conditions in preserve_conditions.items()
            if conditions
        }
    )


def _profile_values(df: DataFrame, names: list[str]) -> dict[str, _ValueProfile]:
    profiles = {name: _ValueProfile() for name in names}
    if names:
        value = F.col("value")
        values = df.select(
            F.posexplode(F.array(*map(quoted, names))).alias("place", "value")
        ).where("value != ''")
        type_masks = values.select(
            "place", value, F.explode(F.array(infer_type_mask(value))).alias("mask")
        )
        padding_flag = F.when(
            (F.col("mask") != TYPE_BITS["string"]) & ~is_canonical_string(value),
            value.rlike(r"\A0[0-9]+\z"),
        )
        for pos, mask, zero_padded in (
            type_masks.select("place", "mask", padding_flag).distinct().collect()
        ):
            profile = profiles[names[pos]]
            profile.masks.add(mask)
            profile.all_plain &= zero_padded is None
            profile.zero_padded |= bool(zero_padded)
    return profiles


def _choose_type(profile: _ValueProfile, stored_type: str | None) -> str:
    inferred_type = _narrowest_type(profile.masks, TYPE_BITS)
    if stored_type not in _TYPE_WIDENINGS:
        return "string" if profile.zero_padded else inferred_type
    allowed_types = _TYPE_WIDENINGS[stored_type]
    allowed_mask = sum(TYPE_BITS[name] for name in allowed_types)
    if inferred_type != "string" and not any(
        mask & (_NUMERIC_MASK if allowed_mask & _NUMERIC_MASK else allowed_mask)
        for mask in profile.masks
    ):
        return inferred_type
    return _narrowest_type(
        (mask for mask in profile.masks if mask & allowed_mask), allowed_types
    )


def _narrowest_type(masks: Iterable[int], candidates: Iterable[str]) -> str:
    """Return the first candidate type allowed by every mask, falling back to the last candidate."""
    common_mask = reduce(operator.and_, masks, -1)
    return next(
        (name for name in candidates if common_mask & TYPE_BITS[name]),
        [*candidates][-1],
    )


def _matching_values_json(conditions: dict[str, Column]) -> Column:
    matching_values = F.struct(
        *(
            F.when(condition, column(name)).alias(name)
            for name, condition in conditions.items()
        )
    )
    return F.when(
        reduce(operator.or_, conditions.values()),
        F.to_json(matching_values, {"ignoreNullFields": "true"}),
    )
