"""Silver layer: cleanse records, quarantine invalid ones, and maintain the latest row or SCD2 history for each key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.control.sources import Source
from tierhouse.environment import Environment
from tierhouse.errors import DataQualityError
from tierhouse.functions.columns import column, quoted, resolve_column_names
from tierhouse.functions.inference import AS_WRITTEN
from tierhouse.functions.times import MICROSECOND_FORMAT
from tierhouse.layers.bronze import LINEAGE_COLUMNS
from tierhouse.operators.cleanse import rejection_count
from tierhouse.operators.dedup import deduplicate_by_id
from tierhouse.operators.history import DimensionSpec, build_scd2_history
from tierhouse.operators.joins import lookup, union_all, semi_join, anti_join
from tierhouse.operators.layout import content_hash
from tierhouse.quality.rules import Check, MinRows, NotNull, Rules, resolve_checks
from tierhouse.quality.validation import (
    FAILED_CHECKS,
    Lookups,
    Verdict,
    failure_count,
    with_failed_checks,
)
from tierhouse.scratch import saved_for_now
from tierhouse.session import run_in_parallel
from tierhouse.tables.upkeep import OPTIMIZE, restore
from tierhouse.tables.versioned import VersionedTable
from tierhouse.tables.writes import merge_into, replace_by_key, upsert_latest

Transform = Callable[[DataFrame], DataFrame]

# Hash of a record's business columns. Rows with the same hash are duplicates, even across loads.
RECORD_HASH = "_record_hash"
# Quarantine reason for records that pass validation but have different values for the same key and effective time.
CONFLICT = "conflict"


@dataclass(frozen=True)
class SilverTable:
    """Configuration for building `silver.<source_id>` and `quarantine.<source_id>` from a source's records.

    Records with the same `keys` are ordered by `sequence` (record_id by default, if that column exists), then by
    ingestion time. If `history_by` names an effective-time column, the table is an SCD Type 2 history of all other
    columns. `cleanse` runs before the `rules` are checked, and `enrich` runs on the valid records. A null key or
    effective time always fails validation. With `recheck`, each run revalidates the quarantined records and releases
    those that now pass. Column names are case-insensitive.
    """

    source_id: str
    keys: Sequence[str]
    rules: Rules = None
    lookups: Lookups = None
    sequence: str | None = None
    cleanse: Transform | None = None
    enrich: Transform | None = None
    history_by: str | None = None
    recheck: bool = False

    @property
    def name(self) -> str:
        return f"silver.{self.source_id}"

    @property
    def quarantine(self) -> str:
        return f"quarantine.{self.source_id}"

    def checks_on(self, columns: Sequence[str]) -> list[Check]:
        """Return the distinct checks, with their column names resolved to the casing used in `columns`."""

        def resolve_check_column(check: Check) -> Check:
            if isinstance(check, MinRows):
                return check
            return replace(
                check, column=resolve_column_names(columns, [check.column])[0]
            )

        not_null_checks = map(NotNull, filter(None, [*self.keys, self.history_by]))
        return resolve_checks(
            [
                resolve_check_column(check)
                for check in (*not_null_checks, *resolve_checks(self.rules))
            ]
        )

    def sequence_in(self, columns: Sequence[str]) -> str | None:
        (name,) = resolve_column_names(columns, [self.sequence or "record_id"])
        return name if self.sequence or name in columns else None


def get_configured_tables(env: Environment) -> list[SilverTable]:
    """Return a silver table spec, with its registered rules, for each active source that has a stored configuration."""
    config_df = env.refinements.read().join(
        env.control.active().selectExpr("source_id", "dq_rules AS rules"), "source_id"
    )
    return [
        SilverTable(**row.asDict(), lookups=build_bronze_lookups(env))
        for row in sorted(config_df.collect())
    ]


def build_bronze_lookups(env: Environment) -> Lookups:
    """Build the lookup table resolver for referential integrity rules. Unqualified names refer to bronze tables."""

    def read_lookup_table(name: str) -> DataFrame | None:
        name = name if "." in name else f"bronze.{name}"
        return env.table(name).read() if env.has_table(name) else None

    return read_lookup_table


def validate_source(env: Environment, source: Source) -> Verdict:
    """Validate a source's entire bronze table against its registered rules and record the results.

    A failed check marks the audit run as failed, but only rules that cannot be applied raise an error.
    """
    run = env.audit.start_run(source.source_id, "silver")
    with env.audit.failing(run):
        table = env.table(source.target_table)
        snapshot = table.version()
        result = Verdict.of(
            table.read(snapshot.version), source.dq_rules, build_bronze_lookups(env)
        )
        env.checks.record(run, result.checks)
    if result.passed:
        env.audit.complete_run(run, snapshot.total_rows)
    else:
        env.audit.fail_run(run, result.complaint)
    return result


def refine(
    env: Environment,
    spec: SilverTable,
    df: DataFrame,
    properties: Mapping | None = None,
) -> Verdict:
    """Process a batch into silver in one audited, idempotent run. The batch is read and validated only once.

    A quarantined correction leaves the existing row in place. A batch below min_rows fails before any data is written.
    The audited row count is the batch size. Check results are computed on deduplicated records and recorded.
    """
    quarantine = env.table(spec.quarantine)
    with env.audit.run(spec.source_id, "silver") as run:
        batch_df = (spec.cleanse(df) if spec.cleanse else df).withColumn(
            "_new", F.lit(True)
        )
        should_recheck = spec.recheck and quarantine.head().total_rows > 0
        if should_recheck:
            quarantined_df = quarantine.read().where(F.col(FAILED_CHECKS) != CONFLICT)
            batch_df = union_all(
                [batch_df, quarantined_df.drop(FAILED_CHECKS, RECORD_HASH)]
            )
        checks = spec.checks_on(batch_df.columns)
        count_exprs = {
            check.name: failure_count(check)
            for check in checks
            if not isinstance(check, MinRows)
        }
        flagged_df = with_failed_checks(batch_df, checks, spec.lookups).withColumn(
            "_valid", F.col(FAILED_CHECKS) == ""
        )
        with (
            saved_for_now(
                flagged_df, {"new": F.count("_new")}, split_by="_valid"
            ) as validated,
            saved_for_now(
                _deduplicate_by_hash(
                    validated.rows.where("NOT _valid").drop("_new", "_valid")
                ),
                count_exprs,
            ) as rejected,
        ):
            run.rows_processed = validated.measured["new"]
            new_df = validated.rows.where("_new").drop("_new", "_valid")
            observed = {check: rejected.measured.get(check.name) for check in checks}
            observed |= {
                c: new_df.select(_record_hash(new_df)).distinct().count()
                for c in checks
                if isinstance(c, MinRows)
            }
            result = Verdict.from_counts(observed)
            env.checks.record(run, result.checks)
            Verdict(
                [
                    check
                    for check in result.checks
                    if check["check_name"] == MinRows.name
                ]
            ).require()

            # Quarantine records before the silver commit and release them only after it, so a crash loses no data.
            _append_new_records(quarantine, rejected.rows)
            valid = validated.rows.where("_valid").drop("_new", "_valid", FAILED_CHECKS)
            merge = _merge_scd2_history if spec.history_by else _upsert_latest_records
            merge(env, spec, spec.enrich(valid) if spec.enrich else valid, properties)
            if should_recheck:
                conflicts_df = quarantine.read().where(F.col(FAILED_CHECKS) == CONFLICT)
                quarantine.replace(union_all([rejected.rows, conflicts_df]), "recheck")
    return result


def refine_incremental(
    env: Environment, spec: SilverTable, bronze_table: str
) -> Verdict | None:
    """Run `refine` on bronze rows appended since the last incremental run. Return None if there is nothing to validate.

    The last processed bronze version is committed with the silver rows, so a failed run is safe to retry. All rows
    are reprocessed if bronze has since been restored or overwritten, or if the intermediate versions have expired.
    """
    bronze = env.table(bronze_table)
    checkpoint_key = f"read:{bronze_table}"
    last_version = env.table(spec.name).head().properties.get(checkpoint_key, -1)
    current_version = bronze.version().version
    is_append_only = last_version >= 0 and bronze.only_grew(
        last_version, current_version
    )
    if is_append_only and all(
        bronze.version(version).operation == OPTIMIZE
        for version in range(last_version + 1, current_version + 1)
    ):
        if not (spec.recheck and env.table(spec.quarantine).head().total_rows):
            return None
        spec = replace(
            spec,
            rules=[
                check
                for check in resolve_checks(spec.rules)
                if not isinstance(check, MinRows)
            ],
        )
    df = (
        bronze.read_appended(last_version, current_version)
        if is_append_only
        else bronze.read(current_version)
    )
    return refine(env, spec, df, {checkpoint_key: current_version})


def refine_all(
    env: Environment, tables: Sequence[SilverTable] = ()
) -> dict[str, Verdict | None]:
    """Run `refine_incremental` in parallel for `tables` and every other configured table whose bronze table exists."""
    explicit_specs = {spec.source_id: spec for spec in tables}
    specs = {
        spec.source_id: spec for spec in get_configured_tables(env)
    } | explicit_specs
    sources_df = env.control.read().where(F.col("source_id").isin(list(specs)))
    bronze_tables = dict(sources_df.select("source_id", "target_table").collect())
    pending_ids = [
        source_id
        for source_id in specs
        if source_id in explicit_specs or env.has_table(bronze_tables[source_id])
    ]

    def refine_source(source_id: str) -> Verdict | None:
        return refine_incremental(
            env,
            specs[source_id],
            bronze_tables.get(source_id) or env.control.source(source_id).target_table,
        )

    return dict(
        zip(pending_ids, run_in_parallel(env.spark, refine_source, pending_ids))
    )


def _upsert_latest_records(
    env: Environment, spec: SilverTable, valid: DataFrame, properties: Mapping | None
) -> None:
    order_columns = [
        spec.sequence_in(valid.columns),
        "_ingested_at" if "_ingested_at" in valid.columns else None,
    ]
    sort_key = F.struct(*map(column, filter(None, order_columns)), content_hash(valid))
    upsert_latest(env.table(spec.name), valid, spec.keys, sort_key, properties)


def _merge_scd2_history(
    env: Environment, spec: SilverTable, valid: DataFrame, properties: Mapping | None
) -> None:
    """Rebuild the SCD2 history of the batch's keys from all their valid records, regardless of arrival order."""
    records_table = env.table(f"records.{spec.source_id}")
    sequence_col = spec.sequence_in(valid.columns)
    *keys, effective_col = version_keys = resolve_column_names(
        valid.columns, [*spec.keys, spec.history_by]
    )
    _append_new_records(records_table, _deduplicate_by_hash(valid))
    affected_df = semi_join(records_table.read(), valid, keys)
    tracked_columns = [
        name
        for name in _get_business_columns(affected_df)
        if name not in (*version_keys, sequence_col)
    ]
    conflict_flags_df = affected_df.groupBy(*map(quoted, version_keys)).agg(
        (F.count("*") > 1).alias("_disputed")
    )
    flagged_df = (
        affected_df.withColumn("_disputed", F.lit(False))
        if sequence_col
        else lookup(affected_df, conflict_flags_df, version_keys)
    )
    with saved_for_now(flagged_df) as materialized:
        conflicts_df = (
            materialized.rows.where("_disputed")
            .drop("_disputed")
            .withColumn(FAILED_CHECKS, F.lit(CONFLICT))
        )
        _append_new_records(env.table(spec.quarantine), conflicts_df)
        dimension = DimensionSpec(
            keys, effective_col, tracked_columns, sequence_col or RECORD_HASH
        )
        history_df = build_scd2_history(
            materialized.rows.where("NOT _disputed"), dimension
        )
        replace_by_key(env.table(spec.name), valid, keys, history_df, properties)


def _get_business_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name in df.columns
        if name not in (*LINEAGE_COLUMNS, AS_WRITTEN, FAILED_CHECKS, RECORD_HASH)
    ]


def _record_hash(df: DataFrame) -> Column:
    """Hash the business columns, sorted by name and omitting nulls so the hash is stable when columns are added."""
    values = F.struct(*map(quoted, sorted(_get_business_columns(df))))
    formats = dict.fromkeys(
        ("timestampFormat", "timestampNTZFormat"), MICROSECOND_FORMAT
    )
    return F.md5(
        F.to_json(values, {"ignoreNullFields": "true", "timeZone": "UTC", **formats})
    )


def _deduplicate_by_hash(df: DataFrame) -> DataFrame:
    return deduplicate_by_id(df.withColumn(RECORD_HASH, _record_hash(df)), RECORD_HASH)


def _append_new_records(table: VersionedTable, df: DataFrame) -> None:
    table.append(
        anti_join(df, table.read(), [RECORD_HASH]) if table.head().total_rows else df
    )


def write_cleansed(
    env: Environment, source_id: str, df: DataFrame, typed_columns: Iterable[str]
) -> DataFrame:
    """Overwrite `silver.<source_id>` with cleansed rows and return the stored table.

    Rejected values in each of `typed_columns` are counted during the write and recorded as a check result.
    """
    table = env.table(f"silver.{source_id}")
    count_exprs = {name: rejection_count(name) for name in typed_columns}
    with env.audit.run(source_id, "silver") as run:
        base_version = table.head().emptied()
        staged = table.stage(df, base_version, count_exprs)
        run.rows_processed = table.publish(
            staged, "replace", base_version, keeps_rows=False
        ).total_rows
        results = (
            {
                "check_name": f"rejected:{name}",
                "observed": n,
                "passed": n == 0,
                "detail": f"{n} rejected in '{name}'",
            }
            for name, n in staged.measured.items()
            if name in count_exprs
        )
        env.checks.record(run, results)
    return table.read()


def split_by_rules(
    env: Environment,
    source_id: str,
    df: DataFrame,
    rules: Rules,
    lookups: Lookups = None,
) -> tuple[DataFrame, DataFrame]:
    """Append valid records to `silver.<source_id>` and invalid records to `quarantine.<source_id>`.

    Quarantined records include their failed checks. Returns the contents of both tables.
    """
    silver = env.table(f"silver.{source_id}")
    quarantine = env.table(f"quarantine.{source_id}")
    with (
        env.audit.run(source_id, "silver") as run,
        saved_for_now(with_failed_checks(df, rules, lookups)) as validated,
    ):
        valid_df = validated.rows.where(F.col(FAILED_CHECKS) == "").select(
            *map(quoted, df.columns)
        )
        dfs_by_table = {
            silver: valid_df,
            quarantine: validated.rows.where(F.col(FAILED_CHECKS) != ""),
        }
        run_in_parallel(
            env.spark, lambda table: table.append(dfs_by_table[table]), dfs_by_table
        )
        run.rows_processed = validated.row_count
    return silver.read(), quarantine.read()


def upsert_with_rollback(
    env: Environment,
    source_id: str,
    batch_df: DataFrame,
    keys: Sequence[str],
    rules: Rules,
    tolerance: float = 0.0,
    lookups: Lookups = None,
) -> Verdict:
    """Upsert into the existing `silver.<source_id>` in one audited run, rolling back if data quality regresses.

    The rules are checked before and after the merge; `lookups` defaults to the environment's tables. If a check's
    violations increase by more than `tolerance` (a fraction of the merged rows), `DataQualityError` is raised. That or
    any other error after the merge restores the previous version. The failed version stays readable for inspection.
    """
    table = env.table(f"silver.{source_id}")
    lookups = lookups or build_bronze_lookups(env)
    with env.audit.run(source_id, "silver") as run:
        previous_version = table.version().version
        result_before = Verdict.of(table.read(previous_version), rules, lookups)
        merged = merge_into(table, batch_df, keys)
        try:
            run.rows_processed = merged.details["updated"] + merged.details["inserted"]
            result_after = Verdict.of(table.read(merged.version), rules, lookups)
            max_increase = tolerance * run.rows_processed
            env.checks.record(run, result_after.checks)
            regressions = [
                new["detail"]
                for old, new in zip(result_before.checks, result_after.checks)
                if new["check_name"] != MinRows.name
                and new["observed"] - old["observed"] > max_increase
            ]
            if regressions:
                raise DataQualityError(
                    f"Version {merged.version} was rolled back: {'; '.join(regressions)}"
                )
        except BaseException:
            restore(table, previous_version)
            raise
    return result_after
