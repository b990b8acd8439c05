"""A versioned table stored as Parquet folders plus one small JSON manifest per version.

    <table>/data/<unique name>/     immutable data, written once by a Spark job
    <table>/versions/               one manifest per version, listing its data folders
    <table>/expiries/               one record per vacuum: the oldest retained version and the unreferenced paths

Data is written before the manifest, so the output of a failed job is never visible to readers. A table supports one
writer at a time; if two start from the same version, the second to commit fails with `ConcurrentWriteError`.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.errors import VersionNotFoundError
from tierhouse.functions.columns import alias_columns, quoted
from tierhouse.functions.times import as_utc, utc_now
from tierhouse.operators.joins import union_all
from tierhouse.operators.layout import repartition_for_write
from tierhouse.scratch import write_with_metrics
from tierhouse.storage import NumberedJsonLog, storage_of
from tierhouse.tables.markers import (
    RangePartitioning,
    Part,
    StagedWrite,
    Version,
    parse_schema,
)
from tierhouse.tables.schema import cast_to_schema, as_nullable, widen_type

HISTORY_SCHEMA = (
    "version bigint, committed_at timestamp_ntz, operation string, rows_added bigint, total_rows bigint,"
    " details map<string,string>"
)

_SPLIT = "tierhouse_split"


class VersionedTable:
    """A table that commits each change as a version. Old versions stay readable until `upkeep.vacuum` expires them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        clock: Callable[[], datetime] = utc_now,
        on_change: Callable[[VersionedTable], None] = lambda table: None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.clock = clock
        self.on_change = on_change
        self.storage = storage_of(spark)
        self._versions = NumberedJsonLog(spark, f"{self.path}/versions")
        self._expiries = NumberedJsonLog(spark, f"{self.path}/expiries")

    def exists(self) -> bool:
        return self._versions.count() > 0

    def head(self) -> Version:
        """Return the current version, or an empty version numbered -1 if nothing has been committed."""
        count = self._versions.count()
        return self._marker(count - 1) if count else Version()

    def readable_versions(self) -> range:
        expiry_count = self._expiries.count()
        oldest_version = (
            json.loads(self._expiries.read(expiry_count - 1))["oldest_kept"]
            if expiry_count
            else 0
        )
        return range(oldest_version, self._versions.count())

    def number_at(self, timestamp: datetime | str) -> int:
        """Return the number of the latest version committed at or before `timestamp`, or -1 if there is none."""
        versions = range(self._versions.count())
        return (
            bisect_right(
                versions,
                as_utc(timestamp),
                key=lambda version: self._marker(version).committed_at,
            )
            - 1
        )

    def version(
        self, version: int | None = None, timestamp: datetime | str | None = None
    ) -> Version:
        """Look up a version by number or as of a timestamp, defaulting to the current version."""
        if version is not None and timestamp is not None:
            raise ValueError("Give a version or a timestamp, not both")
        readable = self.readable_versions()
        if not readable:
            raise VersionNotFoundError(f"There is no table at {self.path}")
        if timestamp is not None:
            version = self.number_at(timestamp)
            if version < 0:
                raise VersionNotFoundError(
                    f"{timestamp} is before the first version of {self.path}"
                )
        if version is not None and version not in readable:
            raise VersionNotFoundError(
                f"{self.path} has versions {readable[0]} to {readable[-1]}, not {version}"
            )
        return self._marker(readable[-1] if version is None else version)

    def history(self, limit: int | None = 10) -> DataFrame:
        """Return the latest `limit` versions (all if None), newest first, including expired versions."""
        if limit is not None and limit < 1:
            raise ValueError("The limit must be at least 1")
        versions = range(self.version().version + 1)[-(limit or 0) :]
        return (
            self._versions.read_all(versions, HISTORY_SCHEMA)
            .orderBy(F.desc("version"))
            .limit(len(versions))
        )

    def read(
        self,
        version: int | None = None,
        timestamp: datetime | str | None = None,
        **extra: Column,
    ) -> DataFrame:
        """Read a version of the table. `extra` columns may reference Spark's file `_metadata` column."""
        manifest = self.version(version, timestamp)
        return self.read_parts(manifest.parts, manifest.columns, **extra)

    def read_parts(
        self, parts: Iterable[Part], schema: StructType, /, **extra: Column
    ) -> DataFrame:
        """Read `parts` with one scan per distinct write schema, cast each scan to `schema` and union the results."""
        paths_by_schema = defaultdict(list)
        for part in parts:
            paths_by_schema[part.schema].append(self.data_path(part.folder))
        scans = []
        for write_schema, paths in (paths_by_schema or {schema.json(): []}).items():
            scan = self.spark.read.schema(parse_schema(write_schema)).parquet(
                *paths, recursiveFileLookup=True
            )
            scan = scan.withColumns(extra) if extra else scan
            if write_schema != schema.json():
                fields = {field.name: field for field in schema} | {
                    name: scan.schema[name] for name in extra
                }
                scan = cast_to_schema(scan, StructType(list(fields.values())))
            scans.append(scan)
        return union_all(scans)

    def only_grew(self, start: int, end: int) -> bool:
        """Check that versions in (`start`, `end`] are append-only and unexpired, so `read_appended` is complete."""
        readable = self.readable_versions()
        versions = range(start + 1, end + 1)
        return start <= end and all(
            version in readable and self._marker(version).keeps_rows
            for version in versions
        )

    def read_appended(self, start: int, end: int) -> DataFrame:
        """Read the rows appended by the versions in (`start`, `end`]. Compactions contribute no rows."""
        commits = (self.version(version) for version in range(start + 1, end + 1))
        parts = [
            part
            for commit in commits
            if commit.keeps_rows and commit.rows_added
            for part in commit.last_write
        ]
        return self.read_parts(parts, self.version(end).columns)

    def read_unshared(self, version: int, other_version: int) -> DataFrame:
        """Read the data folders referenced by `version` but not by `other_version`."""
        manifest = self.version(version)
        return self.read_parts(
            manifest.without(self.version(other_version).parts).parts, manifest.columns
        )

    def snapshot(
        self, version: int | None, timestamp: datetime | str | None
    ) -> Version:
        """Return a version containing exactly the rows that `read` returns for the same arguments."""
        return self.version(version, timestamp)

    def consolidate(self) -> Mapping[str, Any]:
        """Flush pending journal changes, if the table has a journal. Return the properties that record the flush."""
        return {}

    def data_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def create(self, schema: StructType) -> None:
        """Commit an empty first version if the table does not exist."""
        if not self.exists():
            self.publish(
                StagedWrite(), "create", Version(schema=as_nullable(schema).json())
            )

    def append(
        self,
        rows: DataFrame,
        operation: str = "append",
        properties: Mapping | None = None,
    ) -> Version:
        """Append rows as a new version. New columns and wider types evolve the table schema; see `widen_type`."""
        base = self.head()
        return self.publish(self.stage(rows, base), operation, base, properties)

    def replace(
        self,
        rows: DataFrame,
        operation: str = "replace",
        properties: Mapping | None = None,
    ) -> Version:
        """Overwrite the table's data and schema with `rows` as a new version."""
        base = self.head().emptied()
        return self.publish(
            self.stage(rows, base), operation, base, properties, keeps_rows=False
        )

    def stage(
        self,
        rows: DataFrame,
        base: Version | None = None,
        measures: Mapping[str, Column] | None = None,
        omit: Sequence[str] = (),
        files_by: Column | None = None,
        rows_per_file: int | None = None,
        ranges: RangePartitioning | None = None,
    ) -> StagedWrite:
        """Write rows for a later `publish` on top of `base`, collecting metrics in the same pass.

        Incompatible types are rejected before anything is written. Rows with different `files_by` values are written
        to separate files. `rows_per_file` caps the number of rows in each file.
        """
        write_schema = StructType(
            [field for field in rows.schema if field.name not in omit]
        )
        widen_type((base or self.head()).columns, write_schema)
        folder, partition_by = self._new_folder(), None
        if files_by is not None:
            rows, partition_by = (
                repartition_for_write(
                    rows.withColumn(_SPLIT, _path_safe_key(files_by)), _SPLIT
                ),
                _SPLIT,
            )
        if is_split := ranges is not None and ranges.folders > 1:
            split_df = rows.withColumn(
                _SPLIT,
                F.expr(f"spark_partition_id() * {ranges.folders}L DIV {ranges.tasks}"),
            )
            rows, partition_by = (
                split_df.sortWithinPartitions(_SPLIT, *map(quoted, ranges.keys)),
                _SPLIT,
            )
        metrics = write_with_metrics(
            rows, folder, measures, omit, partition_by, rows_per_file
        )
        row_counts = {folder: metrics["row_count"]}
        if is_split and metrics["row_count"]:
            counts_df = (
                self.spark.read.schema(f"{_SPLIT} bigint")
                .parquet(folder)
                .groupBy(_SPLIT)
                .count()
            )
            row_counts = {
                f"{folder}/{_SPLIT}={split_id}": count
                for split_id, count in sorted(counts_df.collect())
            }
        return self._staged(row_counts, write_schema, metrics)

    def stage_each(
        self, rows: DataFrame, period: Column, **measures: Column
    ) -> list[StagedWrite]:
        """Return one staged write per `period`, oldest first, from a single partitioned write.

        This lets a backfill avoid rescanning the input for each version. `measured` also includes the `period`.
        """
        widen_type(self.head().columns, rows.schema)
        metrics_df = rows.groupBy(period.alias("period")).agg(
            F.count("*").alias("row_count"), *alias_columns(measures)
        )
        period_metrics = metrics_df.withColumn(
            _SPLIT, _path_safe_key(F.col("period"))
        ).collect()
        folder = self._new_folder()
        rows.withColumn(_SPLIT, _path_safe_key(period)).write.parquet(
            folder, partitionBy=_SPLIT
        )
        return [
            self._staged(
                {f"{folder}/{_SPLIT}={row[_SPLIT]}": row.row_count},
                rows.schema,
                row.asDict(),
            )
            for row in sorted(
                period_metrics, key=lambda row: (row.period is not None, row.period)
            )
        ]

    def publish(
        self,
        staged: StagedWrite,
        operation: str,
        base: Version | None = None,
        properties: Mapping | None = None,
        *,
        keeps_rows: bool = True,
        rows_added: int | None = None,
        details: Mapping | None = None,
        at: datetime | None = None,
    ) -> Version:
        """Atomically commit the staged rows on top of `base` (default: the current version) as the next version.

        `keeps_rows` indicates that no row of the previous version is updated or deleted. `rows_added` is the number
        of staged rows that are new (default: all). Commit timestamps never decrease.
        """
        base = base or self.head()
        manifest = Version(
            version=base.version + 1,
            committed_at=max(at or self.clock(), base.committed_at),
            operation=operation,
            rows_added=staged.row_count if rows_added is None else rows_added,
            total_rows=base.total_rows + staged.row_count,
            schema=(
                widen_type(base.columns, parse_schema(staged.parts[0].schema)).json()
                if staged.parts
                else base.schema
            ),
            parts=(*base.parts, *staged.filled_parts),
            keeps_rows=keeps_rows,
            properties={**base.properties, **(properties or {})},
            details=details or {},
        )
        self._versions.write(manifest.version, manifest.to_json())
        self.on_change(self)
        return manifest

    def abandon(self, staged: StagedWrite) -> None:
        """Delete staged data that will not be committed."""
        for part in staged.parts:
            self.storage.discard(self.data_path(part.folder))

    def expire_before(
        self, oldest_retained: int, unreferenced_paths: Sequence[str]
    ) -> None:
        """Mark versions before `oldest_retained` as expired and record the paths that are no longer referenced."""
        record = {
            "oldest_kept": oldest_retained,
            "expired_at": self.clock(),
            "released": list(unreferenced_paths),
        }
        self._expiries.write(self._expiries.count(), json.dumps(record, default=str))

    def _marker(self, version: int) -> Version:
        return Version.from_json(self._versions.read(version))

    def _new_folder(self) -> str:
        return self.storage.new_folder(self.data_path(""), "rows")

    def _staged(
        self, row_counts: Mapping[str, int], schema: StructType, metrics: Mapping
    ) -> StagedWrite:
        schema_json = as_nullable(schema).json()
        root = self.data_path("")
        parts = (
            Part(p.removeprefix(root), schema_json, n, *self.storage.usage(p))
            for p, n in row_counts.items()
        )
        return StagedWrite(tuple(parts), metrics)


def _path_safe_key(value: Column) -> Column:
    """Hash any value, including null, to a partition key that needs no escaping in a path."""
    return F.xxhash64(value)
