"""Data quality validation: table-level pass/fail results and row-level checks for quarantining."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from tierhouse.errors import DataQualityError, InvalidRuleError
from tierhouse.functions.columns import (
    alias_columns,
    all_of,
    column,
    concat_matching_names,
    quoted,
    resolve_column_names,
)
from tierhouse.operators.joins import lookup, union_all
from tierhouse.quality.rules import (
    Check,
    InRange,
    MinRows,
    NotNull,
    ForeignKey,
    Rules,
    resolve_checks,
)
from tierhouse.session import create_small_dataframe

FAILED_CHECKS = "failed_checks"

# Lookup tables for referential checks, by name: a mapping, or a function that returns None for an unknown name.
Lookups = Mapping[str, DataFrame] | Callable[[str], DataFrame | None] | None

_RESULT_SCHEMA = "check_name string, observed bigint, passed boolean, detail string"


def validate(
    df: DataFrame, rules: Rules, lookups: Lookups = None, by: Sequence[str] = ()
) -> DataFrame:
    """Validate `df` and return one row per check, or per check and group if `by` is given.

    The columns are check_name, observed, passed and detail, with total_checks and suite_passed for the whole suite.
    All null, row count and range checks share one scan. A referential check reads only its own column and looks up
    each distinct value once. `InvalidRuleError` is raised eagerly for rules that cannot be applied.
    """
    checks = resolve_checks(rules)
    df = _with_checked_columns(df, checks)
    group_cols = list(map(quoted, by))
    checks_by_alias = {f"_count_{index}": check for index, check in enumerate(checks)}
    agg_exprs = {
        name: observed(check, df)
        for name, check in checks_by_alias.items()
        if not isinstance(check, ForeignKey)
    }
    counts_df = df.groupBy(*group_cols).agg(F.count("*"), *alias_columns(agg_exprs))
    orphan_count_dfs = [
        orphan_counts(df, check, lookups, by).select(
            *group_cols, F.col("observed").alias(name)
        )
        for name, check in checks_by_alias.items()
        if isinstance(check, ForeignKey)
    ]
    if orphan_count_dfs:
        counts_df = (
            union_all([counts_df, *orphan_count_dfs])
            .groupBy(*group_cols)
            .agg(*(F.sum(name).alias(name) for name in checks_by_alias))
        )

    result_structs = (
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.col(name).alias("observed"),
            passes(check, F.col(name)).alias("passed"),
            F.concat_ws(" ", name, F.lit(check.counted)).alias("detail"),
        )
        for name, check in checks_by_alias.items()
    )
    return counts_df.select(
        *group_cols,
        F.inline(F.array(*result_structs).cast(f"array<struct<{_RESULT_SCHEMA}>>")),
        F.lit(len(checks)).alias("total_checks"),
        all_of(
            passes(check, F.col(name)) for name, check in checks_by_alias.items()
        ).alias("suite_passed"),
    )


def observed(check: NotNull | InRange | MinRows, df: DataFrame) -> Column:
    """Return the aggregate expression for a check's observed count. Counts are additive across batches."""
    return (
        F.count("*")
        if isinstance(check, MinRows)
        else F.count_if(_violation_condition(check, df))
    )


def passes(check: Check, count: Column | int) -> Column | bool:
    return count >= check.minimum if isinstance(check, MinRows) else count == 0


@dataclass(frozen=True)
class Verdict:
    """The result of a validation suite. `checks` holds check_name, observed, passed and detail for each check."""

    checks: list[dict[str, Any]]

    @classmethod
    def of(cls, df: DataFrame, rules: Rules, lookups: Lookups = None) -> Verdict:
        results = validate(df, rules, lookups).drop("total_checks", "suite_passed")
        return cls(
            [result.asDict() for result in results.collect()]
            if resolve_checks(rules)
            else []
        )

    @classmethod
    def from_counts(cls, counts: Mapping[Check, int]) -> Verdict:
        return cls(
            [
                {
                    "check_name": check.name,
                    "observed": n,
                    "passed": passes(check, n),
                    "detail": f"{n} {check.counted}",
                }
                for check, n in counts.items()
            ]
        )

    @property
    def passed(self) -> bool:
        return all(check["passed"] for check in self.checks)

    @property
    def total_checks(self) -> int:
        return len(self.checks)

    @property
    def complaint(self) -> str:
        return "; ".join(
            check["detail"] for check in self.checks if not check["passed"]
        )

    def require(self) -> None:
        """Raise `DataQualityError` if any check failed."""
        if not self.passed:
            raise DataQualityError(self.complaint)


def validate_sources(sources: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate each source in `tables` against its own dq_rules, also using `tables` for referential lookups.

    Returns one row per source_id and check_name, with observed, passed and source_passed. A source without checks gets
    a no_rules row. A source whose rules cannot be applied gets a rule_error row and does not block the others.
    """
    results, skipped_rows = [], []
    registered_df = sources.where(F.col("source_id").isin(list(tables))).select(
        "source_id", "dq_rules"
    )
    for source_id, rules in registered_df.collect():
        try:
            if resolve_checks(rules):
                result_df = validate(
                    tables[source_id], rules, tables
                ).withColumnRenamed("suite_passed", "source_passed")
                results.append(result_df.withColumn("source_id", F.lit(source_id)))
                continue
            check_name, passed = "no_rules", True
        except InvalidRuleError:
            check_name, passed = "rule_error", False
        skipped_rows.append(
            {
                "source_id": source_id,
                "check_name": check_name,
                "passed": passed,
                "source_passed": passed,
            }
        )
    schema = "source_id string, check_name string, observed bigint, passed boolean, source_passed boolean"
    skipped_df = create_small_dataframe(sources.sparkSession, skipped_rows, schema)
    return union_all([skipped_df, *results]).select(*skipped_df.columns)


def orphan_counts(
    df: DataFrame, check: ForeignKey, lookups: Lookups, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows with a non-null foreign key (`checked_rows`), orphan rows (`observed`) and distinct `orphan_keys`."""
    foreign_key, lookup_keys = _prepare_lookup_keys(df, check, lookups)
    key_counts = df.groupBy(*map(quoted, by), foreign_key.alias("_value")).agg(
        F.count("*").alias("_rows")
    )
    return (
        lookup(key_counts, lookup_keys.withColumn("_known", F.lit(True)), ["_value"])
        .groupBy(*map(quoted, by))
        .agg(
            F.expr(
                "zeroifnull(sum(_rows) FILTER (WHERE _value IS NOT NULL)) AS checked_rows"
            ),
            F.expr(
                "zeroifnull(sum(_rows) FILTER (WHERE _value IS NOT NULL AND _known IS NULL)) AS observed"
            ),
            F.expr("count_if(_value IS NOT NULL AND _known IS NULL) AS orphan_keys"),
        )
    )


def with_failed_checks(
    df: DataFrame, rules: Rules, lookups: Lookups = None
) -> DataFrame:
    """Add a `FAILED_CHECKS` column listing each row's failed checks in rule order, or an empty string if it is valid."""
    checks = resolve_checks(rules)
    checked_df = _with_checked_columns(df, checks)
    failure_conditions = {}
    for index, check in enumerate(checks):
        if isinstance(check, ForeignKey):
            foreign_key, lookup_keys = _prepare_lookup_keys(checked_df, check, lookups)
            match_col = f"_known_{index}"
            checked_df = lookup(
                checked_df.withColumn("_value", foreign_key),
                lookup_keys.withColumn(match_col, F.lit(True)),
                ["_value"],
            )
            failure_conditions[check.name] = foreign_key.isNotNull() & F.isnull(
                match_col
            )
        elif not isinstance(check, MinRows):
            failure_conditions[check.name] = _violation_condition(check, checked_df)
    return checked_df.select(
        *map(quoted, df.columns),
        concat_matching_names(failure_conditions).alias(FAILED_CHECKS),
    )


def failure_count(check: Check) -> Column:
    """Return an aggregate expression counting the rows from `with_failed_checks` that fail this check."""
    return F.count_if(
        F.concat(F.lit(","), FAILED_CHECKS, F.lit(",")).contains(f",{check.name},")
    )


def out_of_range(df: DataFrame, check: InRange) -> DataFrame:
    """Return the rows that fail a range check, with column_name, violation and checked_value (null for NaN)."""
    df = _with_checked_columns(df, [check])
    data_type = _type_at(df.schema, check.column)
    return df.withColumns(
        {
            "column_name": F.lit(check.column),
            "violation": check.violation(data_type),
            "checked_value": F.nanvl(
                check.value(data_type).cast("double"), F.lit(None)
            ),
        }
    ).where("violation IS NOT NULL")


def _with_checked_columns(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add a column for each nested field that a check names, such as address.country, and refuse unknown names."""
    column_names = (check.column for check in checks if not isinstance(check, MinRows))
    nested_names = {
        name.lower(): name for name in column_names if _type_at(df.schema, name) is None
    }
    paths = {name: name.split(".") for name in nested_names.values()}
    unknown_names = [
        name for name, path in paths.items() if _type_at(df.schema, *path) is None
    ]
    if unknown_names:
        raise InvalidRuleError(
            f"The rules name unknown columns: {', '.join(unknown_names)}"
        )
    fields = {name: F.col(".".join(map(quoted, path))) for name, path in paths.items()}
    return df.withColumns(fields) if fields else df


def _type_at(data_type: DataType, *path: str) -> DataType | None:
    """Return the data type of a column or nested field, matched case-insensitively, or None if it does not exist."""
    for field_name in path:
        field_names = data_type.names if isinstance(data_type, StructType) else []
        (field_name,) = resolve_column_names(field_names, [field_name])
        if field_name not in field_names:
            return None
        data_type = data_type[field_name].dataType
    return data_type


def _violation_condition(check: NotNull | InRange, df: DataFrame) -> Column:
    if isinstance(check, NotNull):
        return column(check.column).isNull()
    return check.violation(_type_at(df.schema, check.column)).isNotNull()


def _prepare_lookup_keys(
    df: DataFrame, check: ForeignKey, lookups: Lookups
) -> tuple[Column, DataFrame]:
    """Return the foreign key expression and the lookup table's distinct keys as `_value`.

    Mismatched key types are cast to string unless both are integral or decimal.
    """
    lookup_df = (
        lookups(check.table) if callable(lookups) else (lookups or {}).get(check.table)
    )
    if lookup_df is None or _type_at(lookup_df.schema, check.key) is None:
        raise InvalidRuleError(
            f"The rules name an unknown lookup: {check.table}.{check.key}"
        )
    foreign_key = column(check.column)
    lookup_key = column(check.key)
    key_types = {
        _type_at(df.schema, check.column),
        _type_at(lookup_df.schema, check.key),
    }
    if len(key_types) > 1 and not all(
        isinstance(data_type, (IntegralType, DecimalType)) for data_type in key_types
    ):
        foreign_key = foreign_key.cast("string")
        lookup_key = lookup_key.cast("string")
    return foreign_key, lookup_df.select(lookup_key.alias("_value")).distinct()
