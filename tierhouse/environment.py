"""An environment, such as prod or dev: a set of tables with its own control and audit data."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tierhouse.control.journal import JournaledTable
from tierhouse.control.records import CheckResultsTable, SchemaChangeLog
from tierhouse.control.refinements import SilverConfigTable
from tierhouse.control.runs import AuditTable
from tierhouse.control.sources import ControlTable
from tierhouse.errors import ConcurrentWriteError
from tierhouse.functions.columns import quoted
from tierhouse.functions.times import utc_now
from tierhouse.session import run_in_parallel
from tierhouse.storage import storage_of
from tierhouse.tables.versioned import VersionedTable

_IDENTIFIER_PATTERN = re.compile(r"[^\W_][\w-]*")
_TABLE_REF_OR_BRACE_PATTERN = re.compile(
    rf"\{{({_IDENTIFIER_PATTERN.pattern}(?:\.{_IDENTIFIER_PATTERN.pattern})+)\}}|[{{}}]"
)

_METADATA_TABLES = {
    "config.file_sources": ControlTable,
    "config.refinements": SilverConfigTable,
    "config.schema_changes": SchemaChangeLog,
    "audit.pipeline_runs": AuditTable,
    "audit.check_results": CheckResultsTable,
}

# Maps (session, environment name) to the root path that backs the session's temp views.
_TEMP_VIEW_ROOTS: dict[tuple[SparkSession, str], str] = {}
_TEMP_VIEW_LOCK = threading.Lock()


@dataclass(frozen=True)
class Environment:
    """A named set of tables, with `schema.name` stored at `<root>/<environment>/<schema>/<name>`."""

    spark: SparkSession
    root: str
    name: str = "prod"
    clock: Callable[[], datetime] = utc_now

    def table(self, name: str) -> VersionedTable:
        parts = [self.name, *name.split(".")]
        if not all(map(_IDENTIFIER_PATTERN.fullmatch, parts)):
            raise ValueError(f"'{'.'.join(parts)}' is not a valid table name")
        table_cls = _METADATA_TABLES.get(name, VersionedTable)
        path = "/".join([self.root.rstrip("/"), *parts])
        return table_cls(
            self.spark, path, self.clock, partial(self._refresh_view, name)
        )

    def has_table(self, name: str) -> bool:
        return (
            all(map(_IDENTIFIER_PATTERN.fullmatch, name.split(".")))
            and self.table(name).exists()
        )

    def table_names(self, schema: str = "") -> list[str]:
        """List the committed tables in this environment, optionally limited to one `schema`."""
        parts = schema.split(".") if schema else []
        names = []
        for folder in storage_of(self.spark).folders_in(
            "/".join([self.root.rstrip("/"), self.name, *parts])
        ):
            name = ".".join([*parts, folder])
            if self.has_table(name):
                names.append(name)
            elif len(parts) < 2 and _IDENTIFIER_PATTERN.fullmatch(folder):
                names += self.table_names(name)
        return names

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, including the latest journaled changes for metadata tables."""
        return self.table(name).read()

    def register_views(self) -> None:
        """Register every table as a temp view named `<environment>_<schema>_<name>`, without copying data.

        The views track subsequent commits from this session, including new tables. Call this again to pick up
        commits from other sessions.
        """
        _TEMP_VIEW_ROOTS[self.spark, self.name] = self.root
        for name in self.table_names():
            self._refresh_view(name, self.table(name))

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query, resolving each `{schema.name}` placeholder to that table's current rows."""
        aliases: dict[str, str] = {}

        def replace_match(match: re.Match) -> str:
            return (
                "{" + aliases.setdefault(match[1], f"table_{len(aliases)}") + "}"
                if match[1]
                else match[0] * 2
            )

        template = _TABLE_REF_OR_BRACE_PATTERN.sub(replace_match, query)
        return self.spark.sql(
            template if aliases else query,
            **{alias: self.read(name) for name, alias in aliases.items()},
        )

    @cached_property
    def control(self) -> ControlTable:
        return self.table("config.file_sources")

    @cached_property
    def refinements(self) -> SilverConfigTable:
        return self.table("config.refinements")

    @cached_property
    def schemas(self) -> SchemaChangeLog:
        return self.table("config.schema_changes")

    @cached_property
    def audit(self) -> AuditTable:
        return self.table("audit.pipeline_runs")

    @cached_property
    def checks(self) -> CheckResultsTable:
        return self.table("audit.check_results")

    @property
    def bookkeeping(self) -> tuple[JournaledTable, ...]:
        return self.control, self.refinements, self.schemas, self.audit, self.checks

    def set_up(self) -> Environment:
        """Create any missing control and audit tables. This is idempotent."""
        for table in self.bookkeeping:
            table.set_up()
        return self

    def consolidate(self) -> None:
        """Compact each journal into a new table version, unless a concurrent job is already doing so."""
        with suppress(ConcurrentWriteError):
            run_in_parallel(self.spark, JournaledTable.consolidate, self.bookkeeping)

    def at(self, time: datetime) -> Environment:
        """Return this environment with its clock frozen at `time`, to run a job as of its scheduled time."""
        return replace(self, clock=lambda: time)

    def _refresh_view(self, name: str, table: VersionedTable) -> None:
        if _TEMP_VIEW_ROOTS.get((self.spark, self.name)) == self.root:
            with _TEMP_VIEW_LOCK:
                table.read().createOrReplaceTempView(
                    quoted("_".join([self.name, *name.split(".")]))
                )
