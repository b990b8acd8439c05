"""A versioned table that buffers single-row changes in an append-only journal.

A job over hundreds of sources makes thousands of such changes. Each journal entry is a small JSON file, written
without starting a Spark job. Pending entries are merged on read, and `consolidate` commits the merged result.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.errors import ConcurrentWriteError, VersionNotFoundError
from tierhouse.functions.times import as_utc, moment
from tierhouse.storage import NumberedJsonLog
from tierhouse.tables.markers import Version
from tierhouse.tables.versioned import VersionedTable

JOURNAL_SEQUENCE_COLUMN = "_note"

_JOURNAL_TIMESTAMP_COLUMN = "_noted_at"
_STORED_ENTRIES_PROPERTY = "stored_notes"


class JournaledTable(VersionedTable):
    """A table whose journal entries are appended as rows by default. Override `apply` for other merge logic.

    Each version records how many entries it includes, so an entry written during consolidation is not lost.
    """

    schema: str
    note_schema: str

    def __init__(self, *args):
        super().__init__(*args)
        self._journal = NumberedJsonLog(self.spark, f"{self.path}/journal")
        self._noting = threading.Lock()

    def set_up(self) -> None:
        """Create an empty table if it does not exist."""
        self.create(StructType.fromDDL(self.schema))

    def apply(self, stored_df: DataFrame, journal_df: DataFrame | None) -> DataFrame:
        """Merge any pending journal entries into the stored rows."""
        return (
            stored_df
            if journal_df is None
            else stored_df.unionByName(journal_df.drop(JOURNAL_SEQUENCE_COLUMN))
        )

    def read(
        self,
        version: int | None = None,
        timestamp: datetime | str | None = None,
        **extra_columns: Column,
    ) -> DataFrame:
        """Read the table with journal entries applied, optionally as of `timestamp`.

        If `version` or extra columns are given, only the stored rows are read.
        """
        if version is not None or extra_columns:
            return super().read(version, timestamp, **extra_columns)
        resolved_version = self.version(timestamp=timestamp)
        return self._with_notes(
            resolved_version, self._pending(resolved_version), timestamp
        )

    def stored(self) -> DataFrame:
        """Consolidate pending journal entries and return the stored rows."""
        self.consolidate()
        return super().read()

    def consolidate(self) -> Mapping[str, Any]:
        head = self.head()
        pending_ids = self._pending(head)
        if pending_ids:
            base_version = head.without_rows()
            staged = self.stage(self._with_notes(head, pending_ids), base_version)
            self.publish(
                staged,
                "consolidate",
                base_version,
                {_STORED_ENTRIES_PROPERTY: pending_ids.stop},
                keeps_rows=False,
            )
        return {_STORED_ENTRIES_PROPERTY: pending_ids.stop}

    def snapshot(
        self, version: int | None, timestamp: datetime | str | None
    ) -> Version:
        resolved_version = self.version(version, timestamp)
        if timestamp is None:
            return resolved_version
        staged = self.stage(self.read(timestamp=timestamp), resolved_version)
        return replace(
            resolved_version, parts=staged.filled_parts, total_rows=staged.row_count
        )

    def note(self, *records: Mapping[str, Any]) -> None:
        """Atomically append records to the journal."""
        if not self.exists():
            raise VersionNotFoundError(
                f"There is no table at {self.path}; set up the environment first"
            )
        with self._noting:
            while True:
                metadata = {
                    JOURNAL_SEQUENCE_COLUMN: self._journal.count(),
                    _JOURNAL_TIMESTAMP_COLUMN: self.clock(),
                }
                lines = (
                    json.dumps({**metadata, **record}, default=str)
                    for record in records
                )
                with suppress(ConcurrentWriteError):
                    self._journal.write(
                        metadata[JOURNAL_SEQUENCE_COLUMN], "\n".join(lines)
                    )
                    break
        self.on_change(self)

    def _pending(self, version: Version) -> range:
        return range(
            version.properties.get(_STORED_ENTRIES_PROPERTY, 0), self._journal.count()
        )

    def _with_notes(
        self, version: Version, entry_ids: range, as_of: datetime | str | None = None
    ) -> DataFrame:
        stored_df = self.read_parts(version.parts, version.columns)
        if not entry_ids:
            return self.apply(stored_df, None)
        journal_df = self._journal.read_all(
            entry_ids,
            f"{JOURNAL_SEQUENCE_COLUMN} bigint, {_JOURNAL_TIMESTAMP_COLUMN} timestamp_ntz, {self.note_schema}",
        )
        journal_df = (
            journal_df.where(F.col(_JOURNAL_TIMESTAMP_COLUMN) <= moment(as_utc(as_of)))
            if as_of
            else journal_df
        )
        return self.apply(stored_df, journal_df.drop(_JOURNAL_TIMESTAMP_COLUMN))
