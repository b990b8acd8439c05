"""Data quality check definitions and parsing of a source's dq_rules JSON.

    {"null_cols": ["id"], "min_rows": 100, "value_ranges": {"amount": {"min": 0, "max": 5000}},
     "referential": {"vendor_id": "vendor_master.vendor_id"}}

Every key is optional, a missing bound means unbounded, and unknown keys are ignored. A dotted name, such as
address.country, may refer to a nested field. Column names are matched case-insensitively.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tierhouse.errors import InvalidRuleError
from tierhouse.functions.columns import column, quoted
from tierhouse.functions.jsontext import STRICT_JSON_OPTIONS, is_json_object
from tierhouse.functions.text import is_full_match
from tierhouse.functions.times import from_utc_ntz, moment

Bound = int | Decimal | str | None


@dataclass(frozen=True)
class NotNull:
    """Checks that a column has no nulls. Empty strings and NaN do not count as null."""

    column: str

    @property
    def name(self) -> str:
        return f"null_check:{self.column}"

    @property
    def counted(self) -> str:
        return f"nulls in '{self.column}'"


@dataclass(frozen=True)
class MinRows:
    """Checks that the row count meets a minimum. All other checks pass when their observed count is 0."""

    minimum: int | Decimal
    name = "min_row_count"

    @property
    def counted(self) -> str:
        return f"rows found, minimum: {self.minimum}"


@dataclass(frozen=True)
class InRange:
    """Checks that values are within inclusive bounds. Nulls pass, and NaN exceeds any maximum.

    With numeric bounds, a string value is checked only if it is a plain decimal number. String bounds, such as dates,
    are parsed according to the column's data type.
    """

    column: str
    low: Bound = None
    high: Bound = None

    @property
    def name(self) -> str:
        return f"range_check:{self.column}"

    @property
    def counted(self) -> str:
        return f"values outside range in '{self.column}'"

    def value(self, data_type: DataType) -> Column:
        """Return the expression to compare with the bounds."""
        if (
            isinstance(data_type, NumericType)
            or isinstance(self.low, str)
            or isinstance(self.high, str)
        ):
            return column(self.column)
        text = F.trim(column(self.column).cast("string"))
        return F.when(
            is_full_match(text, r"-?[0-9]+(?:\.[0-9]+)?"), text.try_cast("double")
        )

    def violation(self, data_type: DataType) -> Column:
        """Return a column that is "below" or "above" for out-of-range values, and null otherwise."""
        value = self.value(data_type)
        low, high = (
            _bound_literal(bound, data_type) for bound in (self.low, self.high)
        )
        return F.when(value < low, "below").when(value > high, "above")


@dataclass(frozen=True)
class ForeignKey:
    """Checks that every non-null value exists in the `key` column of a lookup table."""

    column: str
    table: str
    key: str

    @property
    def name(self) -> str:
        return f"referential:{self.column}"

    @property
    def counted(self) -> str:
        return f"values of '{self.column}' missing from {self.table}.{self.key}"


Check = NotNull | MinRows | InRange | ForeignKey
Rules = str | Sequence[Check] | None


def resolve_checks(rules: Rules) -> list[Check]:
    """Return the distinct checks from a JSON string or a list of checks. None, empty and {} rules yield no checks."""
    if not rules:
        return []
    return list(dict.fromkeys(_parse_rules(rules) if isinstance(rules, str) else rules))


def _parse_rules(rules_json: str) -> list[Check]:
    try:
        rules = json.loads(rules_json, parse_float=Decimal, parse_constant=int)
    except ValueError as error:
        raise InvalidRuleError(f"The rules are not valid JSON: {error}") from None
    if not isinstance(rules, dict):
        raise InvalidRuleError("The rules must be a JSON object")

    checks: list[Check] = []
    for name in _get_optional(rules, "null_cols", list) or []:
        checks.append(NotNull(str(name)))
    if _get_optional(rules, "min_rows", int, Decimal) is not None:
        checks.append(MinRows(rules["min_rows"]))
    for name in (ranges := _get_optional(rules, "value_ranges", dict) or {}):
        bounds = _get_optional(ranges, name, dict) or {}
        checks.append(
            InRange(
                name,
                *(
                    _get_optional(bounds, bound_key, int, Decimal, str)
                    for bound_key in ("min", "max")
                ),
            )
        )
    for name in (foreign_keys := _get_optional(rules, "referential", dict) or {}):
        table, _, key = (_get_optional(foreign_keys, name, str) or "").rpartition(".")
        checks.append(ForeignKey(name, table, key))
    return checks


def _get_optional(section: dict, key: str, *allowed_types: type) -> Any:
    value = section.get(key)
    if value is not None and type(value) not in allowed_types:
        raise InvalidRuleError(f"The rules cannot have {value!r} for {key}")
    return value


def _bound_literal(bound: Bound, data_type: DataType) -> Column:
    if bound is None:
        return F.lit(None)
    if isinstance(bound, str):
        return _text_bound_literal(bound, data_type)
    decimal_str = f"{Decimal(bound):f}"
    use_decimal = (
        isinstance(data_type, (IntegralType, DecimalType)) and len(decimal_str) <= 20
    )
    return F.expr(f"{decimal_str}BD") if use_decimal else F.lit(float(bound))


def _text_bound_literal(bound: str, data_type: DataType) -> Column:
    """Parse a string bound on the driver, so an invalid bound is rejected before Spark reads any rows."""
    with suppress(ValueError):
        if isinstance(data_type, (StringType, NullType)):
            return F.lit(bound)
        if isinstance(data_type, NumericType):
            return F.lit(float(bound))
        if isinstance(data_type, (DateType, TimestampNTZType)):
            return moment(bound)
        if isinstance(data_type, TimestampType):
            return from_utc_ntz(moment(bound))
    raise InvalidRuleError(
        f"'{bound}' is no bound for a column of type {data_type.simpleString()}"
    )


_RULES_SCHEMA = """
    null_cols array<string>, min_rows double, value_ranges map<string,struct<min:double,max:double>>,
    referential map<string,string>
"""


def _check_struct_sql(
    check_name: str,
    min_value: str = "NULL",
    max_value: str = "NULL",
    lookup: str = "NULL",
) -> str:
    return (
        f"struct({check_name} AS check_name, double({min_value}) AS min_value, double({max_value}) AS max_value,"
        f" string({lookup}) AS lookup)"
    )


def explode_rules(df: DataFrame, rules_column: str = "dq_rules") -> DataFrame:
    """Explode each JSON rule set into one row per distinct check_name, with min_value, max_value and lookup.

    A non-empty string that is not a JSON object yields a single invalid_rules check.
    """
    not_null_sql = _check_struct_sql("'null_check:' || name")
    min_rows_sql = _check_struct_sql("'min_row_count'", "minimum")
    in_range_sql = _check_struct_sql(
        "'range_check:' || entry.key", "entry.value.min", "entry.value.max"
    )
    foreign_key_sql = _check_struct_sql(
        "'referential:' || entry.key", lookup="entry.value"
    )
    invalid_rules_sql = _check_struct_sql("'invalid_rules'")
    checks_sql = f"""
        if(_invalid, array({invalid_rules_sql}), flatten(array_compact(array(
            transform(array_compact(_rules.null_cols), name -> {not_null_sql}),
            transform(array_compact(array(_rules.min_rows)), minimum -> {min_rows_sql}),
            transform(map_entries(_rules.value_ranges), entry -> {in_range_sql}),
            transform(map_entries(_rules.referential), entry -> {foreign_key_sql})))))
    """
    deduplicate_sql = """
        filter(_checks, (entry, place) ->
            array_position(reverse(_checks.check_name), entry.check_name) = size(_checks) - place)
    """
    checks_df = _with_parsed_rules(df, rules_column).withColumn(
        "_checks", F.expr(checks_sql)
    )
    return checks_df.select(*map(quoted, df.columns), F.inline(F.expr(deduplicate_sql)))


def with_rule_state(df: DataFrame, rules_column: str = "dq_rules") -> DataFrame:
    """Add rule_state: "covered" if the rule set has a check, "invalid" if it cannot be parsed, otherwise "none"."""
    state_sql = """
        CASE WHEN _invalid THEN 'invalid'
             WHEN _rules.min_rows IS NOT NULL
               OR greatest(size(_rules.null_cols), size(_rules.value_ranges), size(_rules.referential)) > 0
             THEN 'covered' ELSE 'none' END AS rule_state
    """
    return _with_parsed_rules(df, rules_column).selectExpr(
        *map(quoted, df.columns), state_sql
    )


def _with_parsed_rules(df: DataFrame, rules_column: str) -> DataFrame:
    is_invalid = F.coalesce(column(rules_column) != "", F.lit(False)) & ~is_json_object(
        rules_column
    )
    return df.withColumns(
        {
            "_invalid": is_invalid,
            "_rules": F.from_json(
                column(rules_column), _RULES_SCHEMA, STRICT_JSON_OPTIONS
            ),
        }
    )
