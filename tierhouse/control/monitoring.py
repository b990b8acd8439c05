"""Monitoring reports. Each expects one input row per run, as returned by `fold_runs` or the audit table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.control.runs import LAYERS, duration_seconds
from tierhouse.functions.text import message_signature
from tierhouse.functions.times import moment, seconds_between
from tierhouse.operators.aggregates import overlap_counts
from tierhouse.operators.joins import lookup, union_all
from tierhouse.operators.ordered import OrderedGroups, first_after, values_before
from tierhouse.scratch import save

RUN_GROUP_KEYS = ("source_id", "layer")
BASELINE_RUN_SECONDS = 480


def summarize_daily_runs(runs: DataFrame) -> DataFrame:
    """Aggregate status counts, rows processed and mean duration by start date and layer."""
    is_success = F.col("status") == "success"
    success_duration = F.when(
        is_success & (duration_seconds() >= 0), duration_seconds()
    )
    return runs.groupBy(
        F.col("start_time").cast("date").alias("run_date"), "layer"
    ).agg(
        F.expr("count(1) AS run_count"),
        F.expr("count_if(status = 'success') AS succeeded"),
        F.expr("count_if(status = 'failed') AS failed"),
        F.expr("count_if(status = 'running') AS running"),
        F.expr("count(DISTINCT source_id) AS source_count"),
        F.expr(
            "zeroifnull(sum(if(status = 'success', rows_processed, NULL))) AS rows_processed"
        ),
        F.try_divide(
            F.sum(success_duration).cast("double"), F.count(success_duration)
        ).alias("mean_seconds"),
    )


def freshness(
    runs: DataFrame, now: datetime, due_every: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each source's last success time per layer, whether its load is overdue, and its first lagging layer."""
    last_success_exprs = (
        F.expr(
            f"max(if(status = 'success' AND layer = '{layer}', end_time, NULL)) AS {layer}_at"
        )
        for layer in LAYERS
    )
    lagging_layer_sql = """
        CASE WHEN bronze_at IS NULL THEN 'bronze'
             WHEN silver_at IS NULL OR silver_at < bronze_at THEN 'silver'
             WHEN gold_at IS NULL OR gold_at < silver_at THEN 'gold' END
    """
    is_overdue = F.isnull("bronze_at") | (F.col("bronze_at") < moment(now - due_every))
    last_success_df = runs.groupBy("source_id").agg(*last_success_exprs)
    return last_success_df.withColumns(
        {"overdue": is_overdue, "lagging_layer": F.expr(lagging_layer_sql)}
    )


def add_recovery_runs(unsuccessful_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `recovered_by`: the first successful run of the same source and layer that started strictly later."""
    successful_df = runs.where("status = 'success' AND start_time IS NOT NULL").select(
        *RUN_GROUP_KEYS, "start_time", "run_id"
    )
    timeline_df = union_all(
        [
            unsuccessful_df.withColumn("_lost", F.lit(True)),
            successful_df.withColumn("_lost", F.lit(False)),
        ]
    )
    ordered_groups = OrderedGroups.of(
        timeline_df, RUN_GROUP_KEYS, ["start_time", "_lost", "run_id"]
    )
    return (
        ordered_groups.scan(recovered_by=first_after(F.expr("if(_lost, NULL, run_id)")))
        .rows.where("_lost")
        .drop("_lost")
    )


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Return one row per outage: a streak of consecutive failed runs for a source and layer."""
    completed_df = runs.where(
        "start_time IS NOT NULL AND status IN ('success', 'failed')"
    )
    return (
        OrderedGroups.of(
            completed_df.select(*RUN_GROUP_KEYS, "start_time", "run_id", "status"),
            RUN_GROUP_KEYS,
            ["start_time", "run_id"],
        )
        .scan(
            recovery=first_after(
                F.expr("if(status = 'success', struct(start_time, run_id), NULL)")
            )
        )
        .rows.where("status = 'failed'")
        .groupBy(*RUN_GROUP_KEYS, "recovery")
        .agg(
            F.expr("min(struct(start_time, run_id)) AS opening"),
            F.expr("count(1) AS failed_runs"),
            F.expr("max(start_time) AS last_failed_at"),
        )
        .selectExpr(
            "opening.run_id AS first_run_id",
            *RUN_GROUP_KEYS,
            "failed_runs",
            "opening.start_time AS first_failed_at",
            "last_failed_at",
            "recovery.start_time AS recovered_at",
        )
        .withColumn(
            "outage_seconds",
            seconds_between("first_failed_at", "recovered_at").cast("double"),
        )
    )


def summarize_error_signatures(runs: DataFrame) -> DataFrame:
    """Aggregate failed runs by layer and error signature, including the source with the most failures."""
    source_failures_df = (
        runs.where("status = 'failed'")
        .groupBy(
            "layer", message_signature("error_message").alias("signature"), "source_id"
        )
        .agg(
            F.expr("count(1) AS runs"),
            F.expr("min(end_time) AS first_seen"),
            F.expr("max(end_time) AS last_seen"),
        )
    )
    return source_failures_df.groupBy("layer", "signature").agg(
        F.expr("sum(runs) AS failed_runs"),
        F.expr("count(1) AS source_count"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("min(struct(-runs, source_id)).source_id AS top_source"),
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return runs that overlap another run of the same source and layer, and so may have loaded duplicates."""
    intervals_df = runs.select(
        "run_id", *RUN_GROUP_KEYS, "status", "start_time", "end_time"
    )
    return overlap_counts(
        intervals_df, RUN_GROUP_KEYS, "run_id", "start_time", "end_time"
    ).where("overlap_count > 0")


def detect_volume_anomalies(
    runs: DataFrame, window_size: int = 7, factor: int = 2
) -> DataFrame:
    """Return successful runs whose row count differs from the rolling median by more than a factor of `factor`.

    The median covers the previous `window_size` successful runs of the same source and layer.
    """
    row_counts_df = runs.where(
        "status = 'success' AND start_time IS NOT NULL AND rows_processed IS NOT NULL"
    )
    row_counts_df = row_counts_df.select(
        "run_id", *RUN_GROUP_KEYS, "start_time", "rows_processed"
    )
    row_count, median_count = (
        F.col(name).cast("decimal(20,0)") for name in ("rows_processed", "usual_rows")
    )
    return (
        OrderedGroups.of(row_counts_df, RUN_GROUP_KEYS, ["start_time", "run_id"])
        .scan(recent=values_before("rows_processed", window_size))
        .rows.where(F.size("recent") == window_size)
        .withColumn("usual_rows", F.get(F.sort_array("recent"), (window_size - 1) // 2))
        .withColumn(
            "anomaly",
            F.when(row_count * factor < median_count, "drop").when(
                row_count > median_count * factor, "spike"
            ),
        )
        .where("anomaly IS NOT NULL")
        .drop("recent")
    )


def compute_duration_percentiles(runs: DataFrame) -> DataFrame:
    """Compute the p50, p95 and maximum duration of successful runs per source and layer.

    Percentiles are approximate, using sketches that can be merged across tasks.
    """
    successful_df = runs.where(
        (F.col("status") == "success") & (duration_seconds() >= 0)
    )
    return (
        successful_df.withColumn(
            "ms", F.floor(duration_seconds() * 1000).cast("bigint")
        )
        .groupBy(*RUN_GROUP_KEYS)
        .agg(
            F.expr("count(1) AS run_count"),
            F.expr("max(ms) AS max_ms"),
            F.percentile_approx("ms", [0.5, 0.95], 2000).alias("estimates"),
        )
        .selectExpr(
            *RUN_GROUP_KEYS,
            "run_count",
            "max_ms",
            "estimates[0] AS p50_ms",
            "estimates[1] AS p95_ms",
        )
    )


def fit_duration_model(runs: DataFrame, train_before: datetime) -> DataFrame:
    """Fit a linear regression of duration on row count per layer, and report its mean absolute error on later runs."""
    successful_df = runs.where(
        F.expr("status = 'success' AND rows_processed IS NOT NULL")
        & (duration_seconds() >= 0)
    )
    samples_df = save(
        successful_df.select(
            "layer",
            F.col("rows_processed").alias("size"),
            duration_seconds().cast("double").alias("seconds"),
            (F.col("start_time") < moment(train_before)).alias("trains"),
        )
    ).rows
    coefficients_df = save(
        samples_df.where("trains")
        .groupBy("layer")
        .agg(
            F.expr("count(1) AS training_runs"),
            F.expr("regr_intercept(seconds, size) AS overhead_seconds"),
            F.expr("regr_slope(seconds, size) AS seconds_per_row"),
            F.expr("min(size) < max(size) AS has_slope"),
        )
        .where("has_slope")
    ).rows
    test_metrics_df = (
        lookup(samples_df.where("NOT trains"), coefficients_df, ["layer"], "inner")
        .groupBy("layer")
        .agg(
            F.expr("count(1) AS test_runs"),
            F.expr(
                "avg(abs(overhead_seconds + seconds_per_row * size - seconds)) AS test_error_seconds"
            ),
        )
    )
    return lookup(coefficients_df, test_metrics_df, ["layer"]).selectExpr(
        "layer",
        "training_runs",
        "zeroifnull(test_runs) AS test_runs",
        "overhead_seconds",
        "seconds_per_row",
        "test_error_seconds",
    )


def alerts(runs: DataFrame, slow_seconds: int = BASELINE_RUN_SECONDS) -> DataFrame:
    """Return runs that need attention, flagged as failed, unfinished, bad_times or slow."""
    duration = duration_seconds()
    alert_type = (
        F.when(F.col("status") == "failed", "failed")
        .when(F.col("status") == "running", "unfinished")
        .when(duration.isNull() | (duration < 0), "bad_times")
        .when(duration > slow_seconds, "slow")
    )
    flagged_df = runs.withColumns(
        {"duration_seconds": duration.cast("double"), "alert": alert_type}
    ).where("alert IS NOT NULL")
    return flagged_df.select(
        "run_id", *RUN_GROUP_KEYS, "start_time", "duration_seconds", "alert"
    )
