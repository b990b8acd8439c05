"""Jobs for point-in-time recovery of the control table and SQL-based reconciliation of environments."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.control.sources import Source
from tierhouse.environment import Environment
from tierhouse.functions.money import total
from tierhouse.functions.times import moment
from tierhouse.layers.bronze import BronzeLoader
from tierhouse.operators.joins import union_all
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import JULY, NEXT_YEAR_START, OCTOBER, YEAR, read_feed
from tierhouse.plans.replay import (
    create_typed_reader,
    split_by_run_time,
    create_environment,
    register_feed,
)
from tierhouse.session import run_in_parallel
from tierhouse.sources.delivery import deliver
from tierhouse.tables.upkeep import restore

_RECONCILIATION_SQL = """
    SELECT '{env}' AS environment, source_id, target_table, successful_runs, audited_rows, row_count, amount_total
    FROM {env}_config_file_sources
    JOIN (
        SELECT source_id, count(*) AS successful_runs, sum(rows_processed) AS audited_rows
        FROM {env}_audit_pipeline_runs WHERE status = 'success' GROUP BY source_id) USING (source_id)
    JOIN ({stored}) USING (source_id)
"""
_STORED_TOTALS_SQL = """
    SELECT '{feed}' AS source_id, count(*) AS row_count, CAST(coalesce(sum(amount), 0) AS decimal(38,2)) AS amount_total
    FROM {env}_bronze_{feed}
"""


@job
def roll_back_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore control and bronze tables to undo a bad deactivation and watermark, reload, and summarize each load."""
    env = create_environment(spark).at(datetime(YEAR, 1, 1)).set_up()
    feeds = _register_feeds(env, data_dir, "ap_invoices", "ar_invoices")
    run_times = [JULY, OCTOBER, _midnight_after_last_arrival(feeds)]
    first_batch, second_batch, third_batch = _split_deliveries(feeds, run_times)

    _load_bronze(env.at(JULY), first_batch)
    misconfigured_control = env.at(datetime(YEAR, 9, 1)).control
    misconfigured_control.deactivate("ar_invoices")
    misconfigured_control.update_watermark("ap_invoices")
    _load_bronze(env.at(OCTOBER), second_batch)
    env = env.at(run_times[-1])
    for table in (env.control, *(env.table(source.target_table) for source in feeds)):
        restore(table, timestamp=datetime(YEAR, 8, 1))
    _load_bronze(env, third_batch)

    audit_df = env.audit.read().selectExpr(
        "source_id AS _source_id", "start_time AS _ingested_at", "rows_processed"
    )
    bronze_dfs = (
        env.read(source.target_table).select("_source_id", "_ingested_at", "amount")
        for source in feeds
    )
    job_no = F.array_position(
        F.array(*map(moment, run_times)), F.col("_ingested_at")
    ).cast("int")
    return (
        union_all([audit_df, *bronze_dfs])
        .groupBy(F.col("_source_id").alias("source_id"), job_no.alias("job_no"))
        .agg(
            F.max("rows_processed").alias("rows_processed"),
            F.count_if(F.isnull("rows_processed")).alias("rows_kept"),
            total("amount").alias("amount_kept"),
        )
    )


@job
def reconcile_by_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register prod and dev SQL views, load prod again, and use the views to reconcile audit and bronze row counts."""
    prod = create_environment(spark).at(JULY).set_up()
    dev = replace(prod, name="dev").set_up()
    feed_names = ("ap_invoices", "ar_receipts")
    feeds = _register_feeds(prod, data_dir, *feed_names)
    _register_feeds(dev, data_dir, *feed_names)
    second_run_time = _midnight_after_last_arrival(feeds)
    first_batch, second_batch = _split_deliveries(feeds, [JULY, second_run_time])

    _load_bronze(prod, first_batch)
    _load_bronze(dev, {})
    prod.register_views()
    dev.register_views()
    _load_bronze(prod.at(second_run_time), second_batch)

    def reconcile_environment(env_name: str) -> DataFrame:
        totals_sql = "UNION ALL".join(
            _STORED_TOTALS_SQL.format(env=env_name, feed=name) for name in feed_names
        )
        return spark.sql(_RECONCILIATION_SQL.format(env=env_name, stored=totals_sql))

    return reconcile_environment("prod").union(reconcile_environment("dev"))


def _register_feeds(
    env: Environment, data_dir: str, *names: str
) -> dict[Source, DataFrame]:
    return {
        register_feed(env, name, "parquet", "landed_at"): read_feed(
            env.spark, data_dir, name
        )
        for name in names
    }


def _midnight_after_last_arrival(feeds: Mapping[Source, DataFrame]) -> datetime:
    (max_landed_at,) = (
        union_all(df.select("landed_at") for df in feeds.values())
        .select(F.max("landed_at"))
        .first()
    )
    return max(max_landed_at or NEXT_YEAR_START, NEXT_YEAR_START).replace(
        hour=0, minute=0, second=0, microsecond=0
    ) + timedelta(days=1)


def _split_deliveries(
    feeds: Mapping[Source, DataFrame], run_times: list[datetime]
) -> list[dict[Source, DataFrame]]:
    """Return one batch per run, mapping each source to the rows that landed since the previous run."""
    return [
        dict(zip(feeds, batches))
        for batches in zip(*(split_by_run_time(df, run_times) for df in feeds.values()))
    ]


def _load_bronze(env: Environment, deliveries: Mapping[Source, DataFrame]) -> None:
    run_in_parallel(
        env.spark, lambda source: deliver(deliveries[source], source), deliveries
    )
    BronzeLoader(env, create_typed_reader(env.spark)).run_all()
