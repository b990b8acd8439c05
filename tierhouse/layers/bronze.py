"""Bronze layer: append raw records from each source in the control table, with lineage columns."""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.control.sources import Source
from tierhouse.environment import Environment
from tierhouse.errors import LoadStopped
from tierhouse.functions.inference import RESCUED
from tierhouse.functions.times import moment
from tierhouse.layers.receipts import LoadCheckpoint
from tierhouse.operators.joins import anti_join
from tierhouse.session import run_in_parallel, started
from tierhouse.sources.files import SOURCE_FILE
from tierhouse.sources.reader import SourceReader
from tierhouse.sources.watermark import event_time, filter_after_watermark
from tierhouse.tables.writes import find_new_records

logger = logging.getLogger(__name__)

LINEAGE_COLUMNS = ("_source_file", "_ingested_at", "_source_id", "_load_type")
INTERRUPTED_MESSAGE = "interrupted after its rows were written"


def add_lineage_columns(
    df: DataFrame, source: Source, loaded_at: datetime
) -> DataFrame:
    """Add the remaining lineage columns to a DataFrame that already has _source_file."""
    source_columns = {
        "_source_id": F.lit(source.source_id),
        "_load_type": F.lit(source.load_type),
    }
    return df.withColumns({"_ingested_at": moment(loaded_at), **source_columns})


@dataclass(frozen=True)
class LoadResult:
    """Outcome of a source load: success, failed, skipped (already succeeded in this job) or not_run."""

    source_id: str
    status: str
    row_count: int | None = None
    error: Exception | None = None


@dataclass(frozen=True)
class _PendingBatch:
    """Rows ready to write, including lineage columns, with the load's starting watermark and open partition folder."""

    rows: DataFrame
    loaded_at: datetime
    mark: datetime | None
    open_folder: datetime | None


class BronzeLoader:
    """Loads sources into their target tables. Full and incremental loads both append.

    An incremental load reads the rows whose watermark column is strictly later than the source's last_loaded_at.
    With `watermark="load_time"`, last_loaded_at is then set to the load time; with "data", to the latest value loaded.
    If the column is derived from partition folder names, the partition at the watermark is rescanned for new files.

    A load's rows and its next watermark are committed in the same table version. If the job crashes before updating
    the control table, the next run recovers the watermark from that version, so no rows are lost or duplicated.
    """

    def __init__(
        self,
        env: Environment,
        reader: SourceReader | None = None,
        watermark: Literal["load_time", "data"] = "load_time",
    ):
        if watermark not in ("load_time", "data"):
            raise ValueError("The watermark must be load_time or data")
        self.env = env
        self.reader = reader or SourceReader(env.spark)
        self.watermark = watermark

    def run_source(self, source_id: str) -> LoadResult:
        """Load one source, even if it is inactive. Failures are recorded in the audit log and re-raised."""
        return self.load(self.env.control.source(source_id))

    def run_all(
        self,
        fail_fast: bool = True,
        job_id: str | None = None,
        stop_after: int | None = None,
        max_workers: int = 8,
    ) -> list[LoadResult]:
        """Load all active sources, `max_workers` at a time, and return one result per source in source_id order.

        With `fail_fast`, loads commit in that order, and the first failure raises `LoadStopped` and leaves the
        remaining sources untouched. Otherwise, failures are reported without raising. Pass the `job_id` of an
        interrupted job to skip the sources that already succeeded in it. `stop_after` limits the number of loads.
        """
        self.env.consolidate()
        sources = self.env.control.active_sources()
        results = {
            source.source_id: LoadResult(source.source_id, "not_run")
            for source in sources
        }
        if job_id:
            succeeded_df = self.env.audit.runs_of(job_id).where(
                "status = 'success' AND layer = 'bronze'"
            )
            for source_id, row_count in (
                succeeded_df.groupBy("source_id").max("rows_processed").collect()
            ):
                if source_id in results:
                    results[source_id] = LoadResult(source_id, "skipped", row_count)
        job_id = job_id or uuid.uuid4().hex
        pending_sources = [
            source
            for source in sources
            if results[source.source_id].status == "not_run"
        ][:stop_after]
        logger.info(
            "Job %s loads %d of %d active sources",
            job_id,
            len(pending_sources),
            len(sources),
        )

        load_results = (self._load_in_order if fail_fast else self._load_apart)(
            pending_sources, job_id, max_workers
        )
        results |= {result.source_id: result for result in load_results}
        if fail_fast and load_results and (error := load_results[-1].error):
            message = f"Job {job_id} stopped at {load_results[-1].source_id}: {error}"
            raise LoadStopped(message, list(results.values())) from error
        return list(results.values())

    def load(self, source: Source, job_id: str | None = None) -> LoadResult:
        return self.complete(self.write(source, job_id))

    def write(self, source: Source, job_id: str | None = None) -> LoadCheckpoint:
        """Run the first phase of a load: start the audit run and commit the rows."""
        return self._publish(source, job_id, partial(self._plan, source))

    def complete(self, checkpoint: LoadCheckpoint) -> LoadResult:
        """Run the second phase of a load: advance the watermark and mark the audit run as successful."""
        with self.env.audit.failing(checkpoint.run):
            self.env.control.set_watermark(
                checkpoint.source_id, checkpoint.mark, checkpoint.loaded_at
            )
        self.env.audit.complete_run(
            checkpoint.run, checkpoint.row_count, started_at=checkpoint.loaded_at
        )
        logger.info(
            "Source %s loaded %d rows", checkpoint.source_id, checkpoint.row_count
        )
        return LoadResult(checkpoint.source_id, "success", checkpoint.row_count)

    def backfill(self, source_id: str, id_column: str) -> LoadResult:
        """Append the deduplicated source records whose ID is missing from bronze, leaving the watermark unchanged."""
        source = self.env.control.source(source_id)
        with self.env.audit.run(source_id, "bronze") as run:
            table = self.env.table(source.target_table)
            missing_df = find_new_records(
                table,
                self.reader.read(source, table.head().columns),
                id_column,
                without_id=False,
            )
            run.rows_processed = table.append(
                add_lineage_columns(missing_df, source, self.env.clock()), "backfill"
            ).rows_added
        return LoadResult(source_id, "success", run.rows_processed)

    def _load_in_order(
        self, sources: list[Source], job_id: str, max_workers: int
    ) -> list[LoadResult]:
        """Load sources sequentially, stopping at the first failure.

        The first source of each target table is planned in the background, but writes still happen in order.
        """
        results = []
        first_sources = list(
            {source.target_table: source for source in reversed(sources)}.values()
        )[::-1]
        with started(self.env.spark, self._plan, first_sources, max_workers) as futures:
            batch_getters = {
                source.source_id: future.result
                for source, future in zip(first_sources, futures)
            }
            for source in sources:
                get_batch = batch_getters.get(
                    source.source_id, partial(self._plan, source)
                )
                results.append(self._attempt(source, job_id, get_batch))
                if results[-1].error:
                    break
        return results

    def _load_apart(
        self, sources: list[Source], job_id: str, max_workers: int
    ) -> list[LoadResult]:
        """Load sources in parallel. Sources that share a target table are loaded sequentially."""
        sources_by_table = defaultdict(list)
        for source in sources:
            sources_by_table[source.target_table].append(source)

        def load_sequentially(table_sources: list[Source]) -> list[LoadResult]:
            return [
                self._attempt(source, job_id, partial(self._plan, source))
                for source in table_sources
            ]

        return list(
            chain(
                *run_in_parallel(
                    self.env.spark,
                    load_sequentially,
                    sources_by_table.values(),
                    max_workers,
                )
            )
        )

    def _attempt(
        self, source: Source, job_id: str, get_batch: Callable[[], _PendingBatch]
    ) -> LoadResult:
        try:
            return self.complete(self._publish(source, job_id, get_batch))
        except Exception as error:
            logger.error("Source %s failed: %s", source.source_id, error)
            return LoadResult(source.source_id, "failed", error=error)

    def _plan(self, source: Source) -> _PendingBatch:
        """Identify the source's new records and their schema without modifying any table."""
        table = self.env.table(source.target_table)
        head, loaded_at = table.head(), self.env.clock()
        checkpoint = LoadCheckpoint.last_of(source, head)
        watermark = (
            checkpoint.mark
            if checkpoint and checkpoint.is_unfinished(source)
            else source.last_loaded_at
        )
        open_partition = (
            checkpoint.open_folder
            if checkpoint and checkpoint.mark == watermark and source.is_incremental
            else None
        )

        lower_bound = (
            open_partition - timedelta.resolution if open_partition else watermark
        )
        df = self.reader.read(
            source, head.columns, lower_bound if source.is_incremental else None
        )
        if open_partition:
            loaded_df = filter_after_watermark(
                table.read(head.version), source, lower_bound
            ).where(F.col("_source_id") == source.source_id)
            df = anti_join(df, loaded_df, [SOURCE_FILE])
        return _PendingBatch(
            add_lineage_columns(df, source, loaded_at),
            loaded_at,
            watermark,
            open_partition,
        )

    def _publish(
        self, source: Source, job_id: str | None, get_batch: Callable[[], _PendingBatch]
    ) -> LoadCheckpoint:
        """Start the audit run, then write the rows, computing the row count and next watermark in the same pass."""
        run = self.env.audit.start_run(source.source_id, "bronze", job_id)
        with self.env.audit.failing(run):
            table = self.env.table(source.target_table)
            head = table.head()
            previous = LoadCheckpoint.last_of(source, head)
            is_resuming = bool(
                previous and job_id and previous.job_id == job_id
            )  # This job already wrote the rows.
            if previous and previous.is_unfinished(source):
                self.env.audit.fail_run(
                    previous.run,
                    INTERRUPTED_MESSAGE,
                    None if is_resuming else previous.row_count,
                )
            if is_resuming:
                return replace(previous, run_id=run.run_id)

            batch = get_batch()
            staged = table.stage(batch.rows, head, self._measures(source, batch))
            metrics = staged.measured
            checkpoint = LoadCheckpoint(
                source_id=source.source_id,
                run_id=run.run_id,
                job_id=job_id,
                row_count=staged.row_count,
                loaded_at=batch.loaded_at,
                mark=metrics.get("mark", batch.loaded_at) or batch.mark,
                found_mark=source.last_loaded_at,
                found_updated_at=source.updated_at,
                open_folder=metrics.get("open_folder") or batch.open_folder,
            )
            version = table.publish(staged, "append", head, checkpoint.as_properties())
            self.env.schemas.record(
                source, version.version, head.columns, version.columns
            )
            if rescued_count := metrics.get("rescued"):
                detail = f"{rescued_count} rows with values that do not fit their column, kept in {RESCUED}"
                self.env.checks.record(
                    run,
                    [
                        dict(
                            check_name="rescued",
                            observed=rescued_count,
                            passed=False,
                            detail=detail,
                        )
                    ],
                )
            return checkpoint

    def _measures(self, source: Source, batch: _PendingBatch) -> dict[str, Column]:
        metrics = {"rescued": F.count(RESCUED)} if RESCUED in batch.rows.columns else {}
        if source.is_incremental and self.watermark == "data":
            metrics["mark"] = F.max(event_time(batch.rows, source))
        if self.reader.has_watermark_folders(source):
            period = event_time(batch.rows, source)
            metrics["open_folder"] = metrics.get(
                "mark", F.max(F.when(period <= moment(batch.loaded_at), period))
            )
        return metrics
