"""Load checkpoints, committed together with the loaded rows and used for crash recovery."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from tierhouse.control.runs import ActiveRun
from tierhouse.control.sources import Source
from tierhouse.functions.times import as_utc
from tierhouse.tables.markers import Version

_TIMESTAMP_FIELDS = (
    "loaded_at",
    "mark",
    "found_mark",
    "found_updated_at",
    "open_folder",
)


@dataclass(frozen=True)
class LoadCheckpoint:
    """State of a load whose rows have been committed to bronze.

    Completing the load sets the control row's last_loaded_at to `mark` and its updated_at to `loaded_at`. `found_mark`
    and `found_updated_at` hold the values of those columns when the load started. For a time-partitioned source,
    `open_folder` is the latest partition at or before the watermark that has received files, and so may receive more.
    """

    source_id: str
    run_id: str
    job_id: str | None
    row_count: int
    loaded_at: datetime
    mark: datetime | None
    found_mark: datetime | None
    found_updated_at: datetime | None
    open_folder: datetime | None = None

    @classmethod
    def last_of(cls, source: Source, bronze_version: Version) -> LoadCheckpoint | None:
        stored = bronze_version.properties.get(_get_checkpoint_key(source.source_id))
        return stored and cls(
            **stored
            | {
                name: as_utc(stored[name])
                for name in _TIMESTAMP_FIELDS
                if stored.get(name)
            }
        )

    @property
    def run(self) -> ActiveRun:
        return ActiveRun(self.run_id, self.source_id, "bronze")

    def as_properties(self) -> dict:
        return {_get_checkpoint_key(self.source_id): vars(self)}

    def is_unfinished(self, source: Source) -> bool:
        """Return whether the control row is still in its pre-load state rather than the expected post-load state."""
        state = (source.last_loaded_at, source.updated_at)
        return state == (self.found_mark, self.found_updated_at) and state != (
            self.mark,
            self.loaded_at,
        )


def _get_checkpoint_key(source_id: str) -> str:
    return f"load:{source_id}"
