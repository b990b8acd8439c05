"""The audit table: one row per run of a source in a layer."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.control.journal import JOURNAL_SEQUENCE_COLUMN, JournaledTable
from tierhouse.functions.times import moment, seconds_between
from tierhouse.operators.joins import union_all
from tierhouse.scratch import save
from tierhouse.tables.writes import replace_by_key

LAYERS = ("bronze", "silver", "gold")
ABANDONED = "abandoned"

# Per-column aggregations over a run's log entries. All other columns take their value from the latest entry.
_RUN_AGGREGATIONS = {
    "start_time": "min(start_time)",
    "cluster_id": "min_by(cluster_id, if(cluster_id IS NULL, NULL, log_id))",
    "notebook_path": "min_by(notebook_path, if(notebook_path IS NULL, NULL, log_id))",
}


def fold_runs(log: DataFrame) -> DataFrame:
    """Aggregate a log of run start and end entries into one row per run_id.

    The outcome comes from the entry with the highest log_id, including its nulls. start_time is the earliest value,
    and cluster_id and notebook_path are the first non-null values. Duplicates and row order do not affect the result.
    """
    agg_exprs = (
        F.expr(f"{_RUN_AGGREGATIONS.get(name, f'max_by({name}, log_id)')} AS {name}")
        for name in log.columns
        if name != "run_id"
    )
    return log.groupBy("run_id").agg(*agg_exprs)


def duration_seconds() -> Column:
    """Return a run's exact duration in seconds: negative if end_time precedes start_time, null if either is null."""
    return seconds_between("start_time", "end_time")


@dataclass
class ActiveRun:
    """A run in progress. The caller sets `rows_processed` inside the `AuditTable.run` context."""

    run_id: str
    source_id: str
    layer: str
    rows_processed: int | None = None


class AuditTable(JournaledTable):
    """Audit log of pipeline runs. `read()` returns one row per run."""

    schema = note_schema = """
        run_id string, source_id string, layer string, status string, rows_processed bigint,
        start_time timestamp_ntz, end_time timestamp_ntz, error_message string, cluster_id string,
        notebook_path string
    """

    def apply(self, stored_df: DataFrame, journal_df: DataFrame | None) -> DataFrame:
        return (
            stored_df
            if journal_df is None
            else self._with_entries(
                stored_df,
                journal_df.withColumnRenamed(JOURNAL_SEQUENCE_COLUMN, "log_id"),
            )
        )

    def start_run(
        self, source_id: str, layer: str, job_id: str | None = None
    ) -> ActiveRun:
        """Record the start of a run. `job_id` groups the runs of a multi-source job."""
        if layer not in LAYERS:
            raise ValueError(f"The layer must be one of {', '.join(LAYERS)}")
        run = ActiveRun(
            f"{job_id}/{uuid.uuid4().hex}" if job_id else uuid.uuid4().hex,
            source_id,
            layer,
        )
        execution_context = {
            "cluster_id": self.spark.conf.get("spark.app.id"),
            "notebook_path": sys.argv[0],
        }
        self._log(run, "running", start_time=self.clock(), **execution_context)
        return run

    def complete_run(
        self,
        run: ActiveRun,
        rows_processed: int | None,
        started_at: datetime | None = None,
    ) -> None:
        """Mark a run as successful. `started_at` backdates the start if work began before the run was recorded."""
        self._log(
            run,
            "success",
            start_time=started_at,
            end_time=self.clock(),
            rows_processed=rows_processed,
        )

    def fail_run(
        self, run: ActiveRun, error_message: str, rows_processed: int | None = None
    ) -> None:
        """Mark a run as failed. `rows_processed` is the number of rows committed despite the failure."""
        self._log(
            run,
            "failed",
            end_time=self.clock(),
            error_message=error_message,
            rows_processed=rows_processed,
        )

    @contextmanager
    def failing(self, run: ActiveRun) -> Iterator[None]:
        """Mark `run` as failed if the block raises, then re-raise the exception."""
        try:
            yield
        except Exception as error:
            self.fail_run(run, str(error))
            raise

    @contextmanager
    def run(
        self, source_id: str, layer: str, job_id: str | None = None
    ) -> Iterator[ActiveRun]:
        """Audit a block as a run: log its start, then success with the row count or failure with the error message."""
        run = self.start_run(source_id, layer, job_id)
        with self.failing(run):
            yield run
        self.complete_run(run, run.rows_processed)

    def runs_of(self, job_id: str) -> DataFrame:
        return self.read().where(F.regexp_extract("run_id", "(?s)(.*)/", 1) == job_id)

    def add_log(self, log: DataFrame) -> None:
        """Import a full run log, e.g. from another system, and commit the result as a single version."""
        self.replace(self._with_entries(self.stored(), log), "add_log")

    def close_stale_runs(self, timeout: timedelta = timedelta(hours=24)) -> DataFrame:
        """Mark runs still running after `timeout`, typically due to a crash, as failed and return them."""
        now = self.clock()
        stale_df = self.stored().where(
            (F.col("status") == "running")
            & (F.col("start_time") < moment(now - timeout))
        )
        closed_runs = save(
            stale_df.withColumns(
                {
                    "status": F.lit("failed"),
                    "end_time": moment(now),
                    "error_message": F.lit(ABANDONED),
                }
            )
        )
        if closed_runs.row_count:
            replace_by_key(self, closed_runs.rows, ["run_id"], closed_runs.rows)
        return closed_runs.rows

    @staticmethod
    def _with_entries(stored_df: DataFrame, entries_df: DataFrame) -> DataFrame:
        min_log_id = F.lit(-(2**63))
        return fold_runs(
            union_all([stored_df.withColumn("log_id", min_log_id), entries_df])
        ).select(*stored_df.columns)

    def _log(self, run: ActiveRun, status: str, **values) -> None:
        self.note(
            {
                "run_id": run.run_id,
                "source_id": run.source_id,
                "layer": run.layer,
                "status": status,
                **values,
            }
        )
