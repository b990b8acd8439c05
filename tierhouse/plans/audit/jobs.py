"""Jobs that build the audit table and operational reports from the recorded run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.control import monitoring
from tierhouse.control.runs import AuditTable, duration_seconds, fold_runs
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import NEXT_YEAR_START, OCTOBER, read_feed
from tierhouse.plans.replay import create_environment


@job
def run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the run log into the audit table and return one row per run with its duration."""
    return (
        _build_audit_table(spark, data_dir)
        .read()
        .withColumn("duration_seconds", duration_seconds().cast("double"))
    )


@job
def close_stale_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark crashed runs still in the running state at year end as failed, and identify each one's recovery run."""
    audit = _build_audit_table(spark, data_dir)
    closed_runs_df = audit.close_stale_runs().drop(
        "rows_processed", "cluster_id", "notebook_path"
    )
    return monitoring.add_recovery_runs(closed_runs_df, audit.read())


@job
def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run outcomes, throughput and mean duration per day and layer."""
    return monitoring.summarize_daily_runs(_runs(spark, data_dir))


@job
def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness per source and layer at year end, and identify lagging layers."""
    return monitoring.freshness(_runs(spark, data_dir), NEXT_YEAR_START)


@job
def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed runs per source and layer, with their time to recovery."""
    return monitoring.find_failure_streaks(_runs(spark, data_dir))


@job
def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by error signature to show the most common causes."""
    return monitoring.summarize_error_signatures(_runs(spark, data_dir))


@job
def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that overlapped others for the same source and layer, with their overlap counts."""
    return monitoring.find_overlapping_runs(_runs(spark, data_dir))


@job
def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs whose row count is under half or over twice the median of the previous seven."""
    return monitoring.detect_volume_anomalies(_runs(spark, data_dir))


@job
def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and worst-case run durations per source and layer, for setting SLOs."""
    return monitoring.compute_duration_percentiles(_runs(spark, data_dir))


@job
def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each layer's fixed overhead and time per row on the first three quarters, and evaluate on the fourth."""
    return monitoring.fit_duration_model(_runs(spark, data_dir), OCTOBER)


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_runs(read_feed(spark, data_dir, "audit_log"))


def _build_audit_table(spark: SparkSession, data_dir: str) -> AuditTable:
    audit = create_environment(spark).at(NEXT_YEAR_START).audit
    audit.set_up()
    audit.add_log(read_feed(spark, data_dir, "audit_log"))
    return audit
