"""Helpers for referencing, aliasing and combining columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: str | Column) -> Column:
    """Convert a literal column name to a Column; return an existing Column unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def resolve_column_names(columns: Sequence[str], names: Iterable[str]) -> list[str]:
    """Resolve `names` against `columns` case-insensitively, as Spark does. Unmatched names are left unchanged."""
    columns_by_lowercase = {col_name.lower(): col_name for col_name in columns}
    return [columns_by_lowercase.get(name.lower(), name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def all_not_null(names: Iterable[str]) -> Column:
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true"
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, in order and comma-separated, or an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Predicate pushdown inlines a plain projection into every filter on it; wrapping it in a generator prevents that.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]
