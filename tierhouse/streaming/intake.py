"""Streaming file discovery with exactly-once writes to tables.

A run processes the available files and stops, so it can be scheduled like a batch job or repeated in a loop. Only file
paths are streamed and stored; the data is read in place. State for later batches is kept in the target tables rather
than a state store, so there is no need for a watermark that bounds state by dropping late rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.settings import FILES_PER_STEP
from tierhouse.sources.files import file_path
from tierhouse.storage import NumberedJsonLog, storage_of
from tierhouse.tables.versioned import VersionedTable

# The schema of Spark's binaryFile source, which only opens files when the content column is selected.
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class TableSink:
    """A table updated by each batch. `apply(df, properties)` must commit one version with those properties."""

    table: VersionedTable
    apply: Callable[[DataFrame, Mapping], object]


class FileStream:
    """A stream of new files under `source_path`, loaded with `read`. Checkpoints are stored under `folder`."""

    def __init__(
        self,
        spark: SparkSession,
        source_path: str,
        folder: str,
        read: Callable[[list[str]], DataFrame],
    ):
        self.spark = spark
        self.watched = source_path
        self.folder = folder.rstrip("/")
        self.read = read
        self._finished = NumberedJsonLog(spark, f"{self.folder}/landings")

    def run(self, sinks: Sequence[TableSink]) -> None:
        """Discover new files, then pass each sink, in order, the rows of all files that it has not yet processed.

        A backlog is processed in batches of `FILES_PER_STEP`, oldest first. Each table commits its offset in the same
        version as the batch's changes, so no file is skipped or applied twice after an interruption.
        """
        self.land()
        offset_key = f"intake:{self.folder}"
        offsets = [
            tuple(sink.table.head().properties.get(offset_key, (0, 0)))
            for sink in sinks
        ]
        for landing_id in range(min(offsets)[0], self._finished.count()):
            for batch, end_offset in self._steps(landing_id):
                for sink, offset in zip(sinks, offsets):
                    if files := [
                        file for index, file in batch if (landing_id, index) >= offset
                    ]:
                        sink.apply(self.read(files), {offset_key: end_offset})

    def land(self) -> None:
        """Discover all new files, regardless of age, and record any found as the next landing (a file manifest)."""
        landing_id = self._finished.count()
        options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
        files_df = self.spark.readStream.load(
            self.watched, "binaryFile", _FILE_LISTING_SCHEMA, **options
        )
        modified_at = F.unix_micros("modificationTime").alias("changed")
        manifest_df = files_df.select(
            modified_at, file_path().alias("file"), F.lit(landing_id).alias("landing")
        )
        writer = manifest_df.writeStream.trigger(availableNow=True).partitionBy(
            "landing"
        )
        writer.start(
            f"{self.folder}/names", "json", checkpointLocation=f"{self.folder}/progress"
        ).awaitTermination()
        if storage_of(self.spark).exists(self._names_of(landing_id)):
            self._finished.write(landing_id, "{}")

    def _steps(
        self, landing_id: int
    ) -> Iterator[tuple[list[tuple[int, str]], tuple[int, int]]]:
        """Yield each batch of (index, path) pairs with its end offset.

        Paths are deduplicated, since a failed task may have left duplicates in the manifest.
        """
        manifest_df = self.spark.read.json(
            self._names_of(landing_id), "changed bigint, file string"
        ).dropna()
        files_df = manifest_df.groupBy("file").agg(F.min("changed").alias("changed"))
        batch_size = FILES_PER_STEP.of(self.spark)
        is_pending = F.lit(True)
        for start in count(0, batch_size):
            rows = (
                files_df.where(is_pending)
                .orderBy("changed", "file")
                .limit(batch_size)
                .collect()
            )
            batch = list(enumerate((row.file for row in rows), start))
            if len(rows) < batch_size:
                yield batch, (landing_id + 1, 0)
                return
            yield batch, (landing_id, start + batch_size)
            modified_at, last = F.col("changed"), rows[-1]
            is_pending = (modified_at > last.changed) | (
                modified_at == last.changed
            ) & (F.col("file") > last.file)

    def _names_of(self, landing_id: int) -> str:
        return f"{self.folder}/names/landing={landing_id}"
