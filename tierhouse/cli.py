"""Command-line interface: `python -m tierhouse --root <lake> [--env dev] <command>`. Exits with 1 on failure."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tierhouse.control import monitoring
from tierhouse.control.sources import OPTIONAL_FIELDS, REQUIRED_FIELDS, Source
from tierhouse.environment import Environment
from tierhouse.errors import LoadStopped, TierhouseError
from tierhouse.finance.sources import STANDARD_SOURCES, register_standard_sources
from tierhouse.finance.workflow import PAYABLES_WORKFLOW
from tierhouse.functions.times import as_utc
from tierhouse.layers.bronze import BronzeLoader, LoadResult
from tierhouse.layers.gold import publish
from tierhouse.layers.silver import (
    SilverTable,
    build_bronze_lookups,
    refine_all,
    refine_incremental,
    validate_source,
)
from tierhouse.layers.workflow import Workflow
from tierhouse.plans.catalog import all_jobs
from tierhouse.scratch import clear_scratch
from tierhouse.session import build_session, run_in_parallel, is_local
from tierhouse.sources.reader import SourceReader
from tierhouse.streaming.watcher import ingest_new_files
from tierhouse.tables import upkeep
from tierhouse.tables.markers import Version
from tierhouse.tables.reports import diff_versions

Arguments = argparse.Namespace
Command = Callable[[Environment, Arguments], bool | None]

_COMMANDS: dict[Command, tuple] = {}
_REPORTS = {
    "runs": lambda runs, now: runs.orderBy(runs.start_time.desc()),
    "daily": lambda runs, now: monitoring.summarize_daily_runs(runs),
    "freshness": monitoring.freshness,
    "outages": lambda runs, now: monitoring.find_failure_streaks(runs),
    "errors": lambda runs, now: monitoring.summarize_error_signatures(runs),
    "anomalies": lambda runs, now: monitoring.detect_volume_anomalies(runs),
    "alerts": lambda runs, now: monitoring.alerts(runs),
}


def _make_option(*names: str, **kwargs) -> tuple:
    return names, kwargs


def _register_command(*options: tuple) -> Callable[[Command], Command]:
    """Register a function as a subcommand. Its docstring is the help text, and returning False signals failure."""

    def decorator(func: Command) -> Command:
        _COMMANDS[func] = options
        return func

    return decorator


_SOURCE = _make_option("source_id")
_SOURCES = _make_option("source_ids", nargs="*")
_TABLE_ARGUMENT = _make_option("table", help="such as bronze.ap_invoices")
_RETENTION_OPTION = _make_option(
    "--retain-hours", type=float, default=upkeep.RETAIN_HOURS
)
_READ_OPTIONS = (
    _make_option(
        "--schemas",
        type=Path,
        metavar="FILE",
        help='JSON of declared schemas: {"source_id": "id bigint, ..."}',
    ),
    _make_option(
        "--infer-once",
        action="store_true",
        help="let CSV columns keep the type of their first load",
    ),
    _make_option(
        "--csv-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="for Spark's reader",
    ),
    _make_option(
        "--option",
        nargs=3,
        action="append",
        default=[],
        metavar=("SOURCE", "NAME", "VALUE"),
        help="for a source",
    ),
    _make_option(
        "--archive", help="Parquet table that holds the files of archive: paths"
    ),
)
_LOAD_OPTIONS = (
    *_READ_OPTIONS,
    _make_option("--watermark", choices=["load_time", "data"], default="load_time"),
    _make_option(
        "--job-id", help="name the job, or resume the stopped job of this name"
    ),
)


@_register_command(
    _make_option(
        "--finance-landing",
        metavar="FOLDER",
        help="also register the standard finance sources there",
    )
)
def setup(env: Environment, args: Arguments) -> None:
    """Create the control and audit tables if they do not exist."""
    env.set_up()
    if args.finance_landing:
        register_standard_sources(env.control, args.finance_landing)


@_register_command(
    *(_make_option(name) for name in REQUIRED_FIELDS),
    *(
        _make_option(f"--{name}")
        for name in ("delimiter", "watermark-column", "dq-rules")
    ),
    _make_option("--no-header", dest="header", action="store_false"),
    _make_option("--inactive", dest="is_active", action="store_false"),
)
def register(env: Environment, args: Arguments) -> None:
    """Register a source, replacing any existing registration."""
    env.control.register(
        **{name: getattr(args, name) for name in REQUIRED_FIELDS + OPTIONAL_FIELDS}
    )


@_register_command(_SOURCE)
def deactivate(env: Environment, args: Arguments) -> None:
    """Stop loading a source."""
    env.control.deactivate(env.control.source(args.source_id).source_id)


@_register_command(
    _SOURCE,
    _make_option(
        "time", nargs="?", type=as_utc, help="without it, the next load takes all rows"
    ),
)
def mark(env: Environment, args: Arguments) -> None:
    """Set or clear a source's watermark, for example after restoring its bronze table."""
    env.control.set_watermark(env.control.source(args.source_id).source_id, args.time)


@_register_command()
def sources(env: Environment, args: Arguments) -> None:
    """Show the control table."""
    _show_rows(env.control.read().orderBy("source_id"), args)


@_register_command(
    _SOURCES, _make_option("--keep-going", action="store_true"), *_LOAD_OPTIONS
)
def load(env: Environment, args: Arguments) -> bool:
    """Load the given sources (default: all active sources) into bronze."""
    loader = _build_loader(env, args)
    if args.source_ids:
        return _report_results(
            [loader.run_source(source_id) for source_id in args.source_ids]
        )
    return _report_results(
        loader.run_all(fail_fast=not args.keep_going, job_id=args.job_id)
    )


@_register_command(
    _SOURCE,
    _make_option(
        "--id-column", help="drop records whose value here is already in bronze"
    ),
    *_READ_OPTIONS,
)
def watch(env: Environment, args: Arguments) -> bool:
    """Ingest only the source files that previous watch runs have not processed."""
    return _report_results(
        [
            ingest_new_files(
                env,
                env.control.source(args.source_id),
                _build_reader(env, args),
                args.id_column,
            )
        ]
    )


@_register_command(_SOURCE, _make_option("id_column"), *_READ_OPTIONS)
def backfill(env: Environment, args: Arguments) -> bool:
    """Append the source records that the watermark filter skipped."""
    return _report_results(
        [
            BronzeLoader(env, _build_reader(env, args)).backfill(
                args.source_id, args.id_column
            )
        ]
    )


@_register_command(_SOURCES)
def validate(env: Environment, args: Arguments) -> bool:
    """Run the registered data quality rules on the bronze tables of the given sources (default: all active)."""
    selected_sources = (
        list(map(env.control.source, args.source_ids)) or env.control.active_sources()
    )

    def run_checks(source: Source) -> list[dict]:
        try:
            return validate_source(env, source).checks
        except TierhouseError as error:
            return [{"check_name": "error", "passed": False, "detail": error}]

    results = run_in_parallel(env.spark, run_checks, selected_sources)
    for source, checks in zip(selected_sources, results):
        for check in checks:
            status = "passed" if check["passed"] else "FAILED"
            print(
                source.source_id, status, check["check_name"], check["detail"], sep="\t"
            )
    return all(check["passed"] for checks in results for check in checks)


@_register_command(
    _SOURCE,
    _make_option("keys", nargs="+"),
    _make_option(
        "--sequence",
        help="the column that is greater in newer records (default: record_id, or the load time)",
    ),
    _make_option(
        "--history-by",
        metavar="COLUMN",
        help="keep a type 2 history by the time in this column",
    ),
    _make_option(
        "--recheck",
        action="store_true",
        help="check quarantined records again in each run",
    ),
)
def refine(env: Environment, args: Arguments) -> None:
    """Save a source's silver configuration and merge the new bronze rows that pass its data quality rules."""
    source = env.control.source(args.source_id)
    config = {
        name: getattr(args, name)
        for name in ("source_id", "keys", "sequence", "history_by", "recheck")
    }
    env.refinements.configure(**config)
    if env.has_table(source.target_table):
        spec = SilverTable(
            **config, rules=source.dq_rules, lookups=build_bronze_lookups(env)
        )
        refine_incremental(env, spec, source.target_table)


@_register_command()
def silver(env: Environment, args: Arguments) -> None:
    """Process new bronze rows into silver for every active source with a saved silver configuration."""
    for source_id, validation_result in refine_all(env).items():
        print(
            source_id,
            (
                "nothing new"
                if validation_result is None
                else validation_result.complaint or "passed"
            ),
            sep="\t",
        )


@_register_command(*_LOAD_OPTIONS)
def workflow(env: Environment, args: Arguments) -> None:
    """Run bronze and silver for all active sources, plus the payables report if all finance sources are active."""
    has_finance = STANDARD_SOURCES.keys() <= {
        source.source_id for source in env.control.active_sources()
    }
    (PAYABLES_WORKFLOW if has_finance else Workflow()).run(
        _build_loader(env, args), args.job_id
    )


@_register_command(_make_option("name", choices=_REPORTS))
def report(env: Environment, args: Arguments) -> None:
    """Show a report on the audit table."""
    _show_rows(_REPORTS[args.name](env.audit.read(), env.clock()), args)


@_register_command(
    _make_option("--stale-hours", type=float, default=24), _RETENTION_OPTION
)
def housekeeping(env: Environment, args: Arguments) -> None:
    """Mark stale runs as failed, then compact and vacuum every table. Do not run while loads are in progress."""
    print(
        env.audit.close_stale_runs(timedelta(hours=args.stale_hours)).count(),
        "stale runs closed",
    )
    env.consolidate()
    run_in_parallel(
        env.spark,
        lambda name: upkeep.compact_and_vacuum(env.table(name), args.retain_hours),
        env.table_names(),
    )


@_register_command(
    _TABLE_ARGUMENT, _make_option("--version", type=int), _make_option("--timestamp")
)
def show(env: Environment, args: Arguments) -> None:
    """Show a table, optionally as of a version or timestamp."""
    _show_rows(env.table(args.table).read(args.version, args.timestamp), args)


@_register_command(
    _make_option("query", help="such as 'SELECT count(*) FROM {bronze.ap_invoices}'"),
    _make_option("--publish-as"),
)
def sql(env: Environment, args: Arguments) -> None:
    """Run Spark SQL over the tables, and show the result or publish it as a gold table."""
    result_df = env.sql(args.query)
    _show_rows(
        publish(env, args.publish_as, result_df) if args.publish_as else result_df, args
    )


@_register_command()
def tables(env: Environment, args: Arguments) -> None:
    """List each table with its version, row count, file count and size in bytes."""
    for name in env.table_names():
        head = env.table(name).head()
        print(name, head.version, head.total_rows, head.file_count, head.size, sep="\t")


@_register_command(
    _TABLE_ARGUMENT, _make_option("since", type=int), _make_option("until", type=int)
)
def diff(env: Environment, args: Arguments) -> None:
    """Show the rows that differ between two versions of a table."""
    _show_rows(diff_versions(env.table(args.table), args.since, args.until), args)


@_register_command(_TABLE_ARGUMENT, _make_option("--limit", type=int, default=10))
def history(env: Environment, args: Arguments) -> None:
    """Show a table's recent version history."""
    _show_rows(env.table(args.table).history(args.limit), args)


@_register_command(
    _TABLE_ARGUMENT, _make_option("--zorder-by", nargs="+", metavar="COLUMN")
)
def optimize(env: Environment, args: Arguments) -> None:
    """Compact a table's small files, or Z-order it by the given columns."""
    _print_version(upkeep.optimize(env.table(args.table), args.zorder_by))


@_register_command(_TABLE_ARGUMENT, _RETENTION_OPTION)
def vacuum(env: Environment, args: Arguments) -> None:
    """Expire a table's old versions and print the paths that are now safe to delete."""
    result = upkeep.vacuum(env.table(args.table), args.retain_hours)
    for path in sorted(set(result.released) - set(result.deleted)):
        print(path)


@_register_command(
    _TABLE_ARGUMENT, _make_option("--version", type=int), _make_option("--timestamp")
)
def restore(env: Environment, args: Arguments) -> None:
    """Restore a table to an earlier version."""
    _print_version(upkeep.restore(env.table(args.table), args.version, args.timestamp))


@_register_command(_TABLE_ARGUMENT, _make_option("target"), _make_option("--to-env"))
def clone(env: Environment, args: Arguments) -> None:
    """Clone a table, optionally into another environment."""
    target = replace(env, name=args.to_env or env.name).table(args.target)
    _print_version(upkeep.clone(env.table(args.table), target))


@_register_command(
    _make_option("name", help="one of those that the command jobs lists"),
    _make_option("data_dir"),
    _make_option("--into"),
)
def job(env: Environment, args: Arguments) -> None:
    """Run a built-in job on a directory of recorded feeds, and show the result or write it to the --into table."""
    if args.name not in all_jobs():
        raise ValueError(f"There is no job {args.name}")
    result_df = all_jobs()[args.name](env.spark, args.data_dir)
    if args.into:
        _print_version(env.table(args.into).replace(result_df))
    else:
        _show_rows(result_df, args)


@_register_command()
def jobs(env: Environment, args: Arguments) -> None:
    """List the built-in jobs."""
    for name, func in all_jobs().items():
        print(f"{name:40}{func.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="tierhouse", description="Bronze, silver and gold data loading on Spark."
    )
    parser.add_argument(
        "--root",
        help="folder that holds all environments (default on a single machine: lake)",
    )
    parser.add_argument(
        "--env", default="prod", help="environment (default: %(default)s)"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show (default: %(default)s)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for names, kwargs in options:
            subparser.add_argument(*names, **kwargs)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierhouse").setLevel(logging.INFO)
    spark = spark or build_session()
    if not args.root and not is_local(spark):
        parser.error("on a cluster, --root must name a folder that all executors share")
    try:
        return int(
            args.run(Environment(spark, args.root or "lake", args.env), args) is False
        )
    except (TierhouseError, AnalysisException, ValueError) as error:
        if isinstance(error, LoadStopped):
            _report_results(error.results)
        print(f"error: {error}", file=sys.stderr)
        return 1
    finally:
        clear_scratch(spark)


def _build_loader(env: Environment, args: Arguments) -> BronzeLoader:
    return BronzeLoader(env, _build_reader(env, args), args.watermark)


def _build_reader(env: Environment, args: Arguments) -> SourceReader:
    archive_df = env.spark.read.parquet(args.archive) if args.archive else None
    schemas = json.loads(args.schemas.read_text("utf-8")) if args.schemas else {}
    source_options: dict[str, dict[str, str]] = {}
    for source_id, name, value in args.option:
        source_options.setdefault(source_id, {})[name] = value
    return SourceReader(
        env.spark,
        archive_df,
        schemas,
        dict(args.csv_option),
        source_options,
        infer_once=args.infer_once,
    )


def _report_results(results: Sequence[LoadResult]) -> bool:
    for result in results:
        print(
            result.source_id,
            result.status,
            result.error or result.row_count or 0,
            sep="\t",
        )
    return not any(result.error for result in results)


def _print_version(version: Version) -> None:
    print(f"version {version.version}: {version.operation}, {version.total_rows} rows")


def _show_rows(df: DataFrame, args: Arguments) -> None:
    df.show(args.rows, truncate=60)
