"""Copy-on-write for keyed tables. Folders are range-partitioned by key, and only affected folders are rewritten."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.joins import (
    key_bounds_aggregates,
    filter_to_key_range,
    semi_join,
)
from tierhouse.operators.layout import repartition_by_range
from tierhouse.scratch import MaterializedResult, saved_for_now
from tierhouse.settings import FOLDER_SCALE_BYTES
from tierhouse.tables.markers import RangePartitioning, Part, StagedWrite, Version
from tierhouse.tables.versioned import VersionedTable

# The table property that lists the keys used to range-partition the table's folders.
RANGE_PARTITIONED_BY = "ranged_by"

MAX_FILE_BYTES = 128 << 20

_ROW_FOLDER_SQL = "regexp_replace(substring_index(_file, '/data/', -1), '/[^/]*$', '')"


def target_folder_bytes(spark: SparkSession, table_bytes: int) -> int:
    """Return the target folder size in bytes.

    It scales with the square root of the table size, to keep both rewrites and the folder count small.
    """
    return max(math.isqrt(table_bytes * FOLDER_SCALE_BYTES.of(spark)), 1)


@dataclass(frozen=True)
class Rewrite:
    """A pending change to version `head`: the incoming `batch`, the `parts` to replace and the output `ranges`."""

    table: VersionedTable
    head: Version
    batch: MaterializedResult
    parts: Sequence[Part]
    ranges: RangePartitioning

    @property
    def rows(self) -> DataFrame:
        return (
            self.table.read_parts(self.parts, self.head.columns)
            if self.parts
            else self.batch.rows.limit(0)
        )

    @property
    def row_count(self) -> int:
        return sum(part.row_count for part in self.parts)

    def arranged(self, df: DataFrame) -> DataFrame:
        return repartition_by_range(df, self.ranges.keys, self.ranges.tasks)

    def stage(self, partitioned_df: DataFrame, **options) -> StagedWrite:
        return self.table.stage(
            partitioned_df, self.head, ranges=self.ranges, **options
        )

    def publish(
        self,
        staged: StagedWrite,
        properties: Mapping | None,
        operation: str = "merge",
        **details: int,
    ) -> Version:
        """Commit the staged write, replacing the rewritten parts."""
        return self.table.publish(
            staged,
            operation,
            self.head.without(self.parts),
            {RANGE_PARTITIONED_BY: list(self.ranges.keys), **(properties or {})},
            keeps_rows=not self.parts,
            rows_added=max(staged.row_count - self.row_count, 0),
            details={"rows_rewritten": self.row_count, **details},
        )


@contextmanager
def rewriting(
    table: VersionedTable,
    batch: DataFrame,
    keys: Sequence[str],
    match_nulls: bool = False,
) -> Iterator[Rewrite]:
    """Materialize `batch` and find the folders containing its keys, scanning only key columns within its key range.

    The scan is skipped for a single-folder table, so data from one append is range-partitioned on the first change.
    """
    head = table.head()
    with saved_for_now(batch, key_bounds_aggregates(keys[0])) as materialized:
        parts = head.parts if materialized.row_count else ()
        if len(parts) > 1:
            existing_df = table.read_parts(
                parts, head.columns, _file=F.col("_metadata.file_path")
            )
            matched_df = semi_join(
                filter_to_key_range(
                    existing_df, materialized.rows, keys[0], materialized.measured
                ),
                materialized.rows,
                keys,
                match_nulls,
            )
            folders_df = matched_df.selectExpr(_ROW_FOLDER_SQL).distinct()
            affected_folders = {
                name
                for (folder,) in folders_df.collect()
                for name in (folder, folder.partition("/")[0])
            }
            parts = [part for part in parts if part.folder in affected_folders]

        batch_bytes = table.storage.usage(materialized.folder)[1]
        rewrite_bytes = batch_bytes + sum(part.size for part in parts)
        folder_count = max(
            round(
                rewrite_bytes
                / target_folder_bytes(table.spark, head.size + batch_bytes)
            ),
            1,
        )
        task_count = folder_count * max(
            math.ceil(rewrite_bytes / folder_count / MAX_FILE_BYTES), 1
        )
        yield Rewrite(
            table,
            head,
            materialized,
            parts,
            RangePartitioning(keys, task_count, folder_count),
        )
