"""Table maintenance: compaction, clustering, retention, restore and clone."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tierhouse.functions.columns import quoted, resolve_column_names
from tierhouse.operators.layout import zorder
from tierhouse.session import shuffle_partitions
from tierhouse.tables.markers import RangePartitioning, StagedWrite, Version
from tierhouse.tables.rewrite import (
    MAX_FILE_BYTES,
    RANGE_PARTITIONED_BY,
    target_folder_bytes,
)
from tierhouse.tables.versioned import VersionedTable

logger = logging.getLogger(__name__)

OPTIMIZE = "optimize"
RETAIN_HOURS = 168

_CLUSTERED_BY = "clustered_by"

# The default file size is 1/16 of the table size, with this lower bound, so small tables can still be read in parallel.
_MIN_FILE_BYTES = 4 << 20
# Maximum clustering tasks per shuffle partition of the session. Above this limit, each task writes several files.
_TASKS_PER_PARTITION = 4


def optimize(
    table: VersionedTable,
    zorder_by: Sequence[str] | None = None,
    file_bytes: int | None = None,
    min_files: int = 1,
) -> Version:
    """Compact or Z-order the table in a single commit, without changing its data.

    With `zorder_by`, all rows are clustered on those columns into at least `min_files` files. Otherwise, only folders
    whose average file size is below half of `file_bytes` are read and compacted. Compaction needs no shuffle unless
    the table was previously clustered or range-partitioned, in which case the compacted rows get the same layout.
    """
    head = table.version()
    columns = head.columns.names
    folder_bytes = target_folder_bytes(table.spark, head.size)
    if missing_columns := [
        name
        for name in resolve_column_names(columns, zorder_by or ())
        if name not in columns
    ]:
        raise ValueError(f"The table has no column {', '.join(missing_columns)}")
    layout = {_CLUSTERED_BY: list(zorder_by)} if zorder_by else head.properties
    cluster_keys, range_keys = (
        [
            name
            for name in resolve_column_names(columns, layout.get(property_key, ()))
            if name in columns
        ]
        for property_key in (_CLUSTERED_BY, RANGE_PARTITIONED_BY)
    )
    file_bytes = file_bytes or min(
        folder_bytes if range_keys else max(head.size // 16, _MIN_FILE_BYTES),
        MAX_FILE_BYTES,
    )
    parts = [
        part
        for part in head.parts
        if zorder_by or 2 * part.size < file_bytes * part.file_count
    ]
    base = head.without(parts)
    if not zorder_by and head.file_count - base.file_count < 2:
        return table.publish(
            StagedWrite(), OPTIMIZE, head, details={"rows_rewritten": 0}
        )

    rewrite_bytes = head.size - base.size
    row_count = head.total_rows - base.total_rows
    file_count = max(math.ceil(rewrite_bytes / file_bytes), min_files)
    options = {}
    df = table.read_parts(
        parts,
        head.columns,
        _row=F.xxhash64("_metadata.file_size", "_metadata.row_index"),
    )
    if cluster_keys:
        task_count = min(
            file_count, _TASKS_PER_PARTITION * shuffle_partitions(table.spark)
        )
        df = zorder(df, cluster_keys, file_count, task_count, row_count, "_row")
        options = {
            "rows_per_file": (
                math.ceil(row_count / file_count) if task_count < file_count else None
            )
        }
    elif range_keys:
        df = df.repartitionByRange(file_count, *map(quoted, range_keys), "_row")
        options = {
            "ranges": RangePartitioning(
                range_keys,
                file_count,
                min(math.ceil(rewrite_bytes / folder_bytes), file_count),
            )
        }
    else:
        df = df.coalesce(file_count)
    staged = table.stage(df.drop("_row"), head, **options)
    details = {"rows_rewritten": row_count, "zorder_by": ",".join(cluster_keys)}
    return table.publish(staged, OPTIMIZE, base, layout, rows_added=0, details=details)


@dataclass(frozen=True)
class VacuumResult:
    """The versions expired by a vacuum, the paths no longer referenced, and the subset of those that were deleted."""

    expired: range
    released: list[str]
    deleted: list[str]


def vacuum(
    table: VersionedTable,
    retain_hours: float = RETAIN_HOURS,
    now: datetime | None = None,
) -> VacuumResult:
    """Expire the versions superseded more than `retain_hours` ago. The current version never expires.

    Paths that no retained version references, including orphans left by failed jobs, are recorded under
    `<table>/expiries`. Only paths written by this process are deleted; the rest are left to the storage system's
    cleanup job, which can use that record.
    """
    if retain_hours < 0:
        raise ValueError("The retention cannot be negative")
    readable = table.readable_versions()
    cutoff = (now or table.clock()) - timedelta(hours=retain_hours)
    oldest_retained = max(
        table.number_at(cutoff - timedelta.resolution), readable.start
    )
    expired = range(readable.start, oldest_retained)

    old_folders = _referenced_folders(table, expired)
    live_folders = _referenced_folders(table, range(oldest_retained, readable.stop))
    unreferenced_paths = sorted(
        map(
            table.data_path,
            (old_folders - live_folders)
            | _find_orphan_folders(table, old_folders | live_folders, cutoff),
        )
    )
    if expired or unreferenced_paths:
        table.expire_before(oldest_retained, unreferenced_paths)
    return VacuumResult(
        expired,
        unreferenced_paths,
        [path for path in unreferenced_paths if table.storage.discard(path)],
    )


def _find_orphan_folders(
    table: VersionedTable, referenced: set[str], cutoff: datetime
) -> set[str]:
    """Return unreferenced data folders modified before `cutoff`. A running job may still commit newer ones."""
    candidates = set(table.storage.folders_in(table.data_path(""))) - {
        folder.partition("/")[0] for folder in referenced
    }
    return {
        folder
        for folder in candidates
        if table.storage.changed_at(table.data_path(folder)) < cutoff
    }


def _referenced_folders(table: VersionedTable, versions: range) -> set[str]:
    return {
        part.folder for version in versions for part in table.version(version).parts
    }


def compact_and_vacuum(
    table: VersionedTable, retain_hours: float = RETAIN_HOURS
) -> Version:
    """Run routine maintenance: compact the table, then expire its old versions. Returns the compacted version."""
    compacted = optimize(table)
    vacuum(table, retain_hours)
    return compacted


def restore(
    table: VersionedTable,
    version: int | None = None,
    timestamp: datetime | str | None = None,
) -> Version:
    """Restore the table to an earlier version or timestamp as a new commit. History is kept and no data is copied.

    A control or audit table first commits its pending changes, so they are also rolled back but remain in the history.
    """
    if (version is None) == (timestamp is None):
        raise ValueError("A restore needs either a version or a timestamp")
    snapshot = table.snapshot(version, timestamp)
    logger.warning("Restoring %s to version %d", table.path, snapshot.version)
    return _commit_replacement(
        table,
        snapshot,
        StagedWrite(),
        "restore",
        {"restored_version": snapshot.version},
    )


def clone(source: VersionedTable, target: VersionedTable) -> Version:
    """Create or replace `target` as a deep clone: an independent copy of the schema and current rows of `source`."""
    if source.path == target.path:
        raise ValueError("A table cannot be cloned onto itself")
    details = {"source": source.path, "source_version": source.version().version}
    return _commit_replacement(
        target, Version(), target.stage(source.read(), Version()), "clone", details
    )


def _commit_replacement(
    table: VersionedTable,
    snapshot: Version,
    staged: StagedWrite,
    operation: str,
    details: dict,
) -> Version:
    """Consolidate any pending changes, then commit a version that replaces the table's contents."""
    properties = table.consolidate()
    head = table.head()
    base = replace(snapshot, version=head.version, committed_at=head.committed_at)
    return table.publish(
        staged, operation, base, properties, keeps_rows=False, details=details
    )
