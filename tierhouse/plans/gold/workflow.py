"""End-to-end workflows from landing files to gold tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tierhouse.control.sources import Source
from tierhouse.environment import Environment
from tierhouse.finance.workflow import (
    SILVER_INVOICES,
    PAYABLES_WORKFLOW,
    PAYMENT_PRACTICE_SQL,
    SILVER_VENDORS,
)
from tierhouse.layers.bronze import BronzeLoader
from tierhouse.layers.workflow import Workflow
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import JULY, read_feed, split_by_time
from tierhouse.plans.replay import (
    create_typed_reader,
    deliver_to_reader,
    create_environment,
    register_feed,
)
from tierhouse.session import run_in_parallel
from tierhouse.sources.delivery import LOSSLESS_CSV_EMPTY_STRING_OPTIONS, deliver

_FEED_FORMATS = {
    "gl_transactions": "csv",
    "ap_invoices": "csv",
    "vendor_master": "parquet",
}


@job
def payables_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver and gold on each half-year's ledger, invoice and vendor files, and return monthly payables."""
    env = create_environment(spark).set_up()
    source_batches = {
        register_feed(env, feed, file_format): split_by_time(
            read_feed(spark, data_dir, feed), JULY
        )
        for feed, file_format in _FEED_FORMATS.items()
    }
    for i in (0, 1):
        gold_dfs = _run_workflow(
            env,
            f"half-{i + 1}",
            {source: dfs[i] for source, dfs in source_batches.items()},
        )
    return gold_dfs["monthly_payables"]


@job
def payment_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a workflow with a SQL-defined gold table that reports payment timeliness by vendor category and month."""
    env = create_environment(spark).set_up()
    silver_tables = [SILVER_INVOICES, SILVER_VENDORS]
    sources = [
        register_feed(env, table.source_id, "parquet") for table in silver_tables
    ]
    run_in_parallel(
        spark,
        lambda source: deliver(read_feed(spark, data_dir, source.source_id), source),
        sources,
    )
    workflow = Workflow(silver_tables, {"payment_practice": PAYMENT_PRACTICE_SQL})
    return workflow.run(BronzeLoader(env, create_typed_reader(spark)))[
        "payment_practice"
    ]


def _run_workflow(
    env: Environment, job_id: str, deliveries: dict[Source, DataFrame]
) -> dict[str, DataFrame]:
    """Write the deliveries to per-run landing folders and run the payables workflow on all files in them."""
    reader = create_typed_reader(env.spark, LOSSLESS_CSV_EMPTY_STRING_OPTIONS)
    reader = replace(reader, locate=lambda source: f"{source.source_path}/{job_id}")
    run_in_parallel(
        env.spark,
        lambda source: deliver_to_reader(reader, deliveries[source], source),
        deliveries,
    )
    return PAYABLES_WORKFLOW.run(BronzeLoader(env, reader), job_id)
