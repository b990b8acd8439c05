"""Commit metadata recorded for each table version."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql.types import StructType

from tierhouse.functions.times import as_utc


class RangePartitioning(NamedTuple):
    """A write layout: `tasks` range partitions on `keys`, with adjacent partitions grouped into `folders` folders."""

    keys: Sequence[str]
    tasks: int
    folders: int


@dataclass(frozen=True)
class Part:
    """A subfolder of the table's data folder, with its write-time `schema` as JSON and its `size` in bytes."""

    folder: str
    schema: str
    row_count: int
    file_count: int
    size: int


@dataclass(frozen=True)
class StagedWrite:
    """Data written by one job but not yet committed to a version."""

    parts: tuple[Part, ...] = ()
    measured: Mapping[str, Any] = field(default_factory=dict)

    @property
    def row_count(self) -> int:
        return sum(part.row_count for part in self.parts)

    @property
    def filled_parts(self) -> tuple[Part, ...]:
        return tuple(part for part in self.parts if part.row_count)


@dataclass(frozen=True)
class Version:
    """Metadata for one table version. Later versions inherit `properties`, such as input offsets, but not `details`.

    `keeps_rows` means that all rows of the previous version are retained. Any `rows_added` are then in `last_write`.
    """

    version: int = -1
    committed_at: datetime = datetime.min
    operation: str = ""
    rows_added: int = 0
    total_rows: int = 0
    schema: str = StructType().json()
    parts: tuple[Part, ...] = ()
    keeps_rows: bool = False
    properties: Mapping[str, Any] = field(default_factory=dict)
    details: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Version:
        values = json.loads(text)
        parts = tuple(
            Part(**{**part, "schema": part["schema"] or values["schema"]})
            for part in values["parts"]
        )
        return cls(
            **{**values, "committed_at": as_utc(values["committed_at"]), "parts": parts}
        )

    def to_json(self) -> str:
        """Serialize to JSON, omitting part schemas that match the table schema, as most do."""
        parts = [
            {
                **vars(part),
                "schema": None if part.schema == self.schema else part.schema,
            }
            for part in self.parts
        ]
        return json.dumps({**vars(self), "parts": parts}, default=str)

    @property
    def columns(self) -> StructType:
        return parse_schema(self.schema)

    @property
    def size(self) -> int:
        return sum(part.size for part in self.parts)

    @property
    def file_count(self) -> int:
        return sum(part.file_count for part in self.parts)

    @property
    def last_write(self) -> list[Part]:
        """The parts written by the same job as the latest part."""
        job_folder = self.parts[-1].folder.partition("/")[0]
        return [part for part in self.parts if part.folder.startswith(job_folder)]

    def without_rows(self) -> Version:
        """Return the base version for a commit that rewrites all rows."""
        return replace(self, total_rows=0, parts=())

    def emptied(self) -> Version:
        """Return the base version for a commit that overwrites both data and schema."""
        return replace(self.without_rows(), schema=Version.schema)

    def without(self, rewritten_parts: Iterable[Part]) -> Version:
        """Return the base version for a commit that rewrites the given parts."""
        folders = {part.folder for part in rewritten_parts}
        parts = tuple(part for part in self.parts if part.folder not in folders)
        return replace(
            self, total_rows=sum(part.row_count for part in parts), parts=parts
        )


def parse_schema(text: str) -> StructType:
    return StructType.fromJson(json.loads(text))
