"""Metadata-driven silver jobs that read their keys, ordering, mode and rules from stored configuration."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.environment import Environment
from tierhouse.layers.silver import CONFLICT, refine_all
from tierhouse.operators.joins import union_all
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import APRIL, JULY, OCTOBER, read_feed, split_by_time
from tierhouse.plans.replay import create_environment, register_feed
from tierhouse.session import run_in_parallel


@job
def refine_configured_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three sources (two without a sequence column) into silver in two runs and return each row's destination."""
    env = create_environment(spark).set_up()
    invoice_rules = {"null_cols": ["INVOICE_ID", "Vendor_ID", "Amount"]}
    _configure_refinement(
        env, "ap_invoices", "Invoice_ID", invoice_rules, sequence="Record_ID"
    )
    _configure_refinement(
        env, "ar_invoices", "Invoice_ID", {"null_cols": ["Customer_ID", "Amount"]}
    )
    receipt_rules = {
        "value_ranges": {"Amount": {"min": 0, "max": 9_999_999}},
        "referential": {"Invoice_ID": "ar_invoices.Invoice_ID"},
    }
    _configure_refinement(env, "ar_receipts", "RECEIPT_ID", receipt_rules)
    feeds = {
        name: read_feed(spark, data_dir, name)
        for name in ("ap_invoices", "ar_invoices", "ar_receipts")
    }
    _load_and_refine(env, feeds, JULY)

    failed_columns = "array_distinct(transform(split(failed_checks, ','), name -> substring_index(name, ':', -1)))"
    return union_all(
        env.read(f"{destination}.{name}").selectExpr(
            f"'{name}' AS source_id",
            f"{df.columns[0]} AS row_id",
            f"'{destination}' AS destination",
            "invoice_id",
            "amount",
            f"{failed_count} AS failed_count",
        )
        for name, df in feeds.items()
        for destination, failed_count in (
            ("silver", "0"),
            ("quarantine", f"size({failed_columns})"),
        )
    )


@job
def refine_vendor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 vendor history without record IDs and return all versions plus invalid and conflicting rows."""
    env = create_environment(spark).set_up()
    vendors_df = read_feed(spark, data_dir, "vendor_master")
    rules = {
        "null_cols": ["vendor_id", "vendor_name"],
        "value_ranges": {"terms_days": {"min": 0, "max": 90}},
    }
    _configure_refinement(
        env, "vendor_master", "vendor_id", rules, history_by="landed_at"
    )
    _load_and_refine(
        env, {"vendor_master": vendors_df.drop("record_id", "file_name")}, JULY
    )

    columns = vendors_df.drop("record_id", "file_name", "landed_at").columns
    history_df = env.read("silver.vendor_master").selectExpr(
        "if(is_current, 'current', 'closed') AS state",
        *columns,
        "valid_from AS landed_at",
        "valid_to",
    )
    state_expr = f"if(failed_checks = '{CONFLICT}', 'conflict', 'invalid') AS state"
    return union_all(
        [
            history_df,
            env.read("quarantine.vendor_master").selectExpr(
                state_expr, *columns, "landed_at"
            ),
        ]
    )


@job
def release_quarantined_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release quarantined invoices as vendors arrive over three runs, reporting when each record arrived and passed."""
    env = create_environment(spark).set_up()
    rules = {
        "null_cols": ["invoice_id", "vendor_id", "amount"],
        "referential": {"vendor_id": "vendor_master.vendor_id"},
    }
    _configure_refinement(
        env, "ap_invoices", "invoice_id", rules, sequence="record_id", recheck=True
    )
    feeds = {
        name: read_feed(spark, data_dir, name)
        for name in ("ap_invoices", "vendor_master")
    }
    run_end_times = _load_and_refine(env, feeds, APRIL, OCTOBER)

    record_columns = "record_id", "invoice_id", "vendor_id", "amount"
    snapshots = [
        env.table(f"{layer}.ap_invoices")
        .read(timestamp=ended_at)
        .select(*record_columns, F.lit(run_no).alias(layer))
        for run_no, ended_at in enumerate(run_end_times, 1)
        for layer in ("bronze", "quarantine")
    ]
    current_df = env.read("silver.ap_invoices").select(
        *record_columns, F.lit(True).alias("silver")
    )
    is_quarantined = f"max(quarantine) <=> {len(run_end_times)}"
    return (
        union_all([*snapshots, current_df])
        .groupBy(*record_columns)
        .agg(
            F.min("bronze").alias("arrived_in"),
            F.expr(
                f"if({is_quarantined}, NULL, coalesce(max(quarantine) + 1, min(bronze))) AS passed_in"
            ),
            F.expr(
                f"if(max(silver), 'current', if({is_quarantined}, 'quarantined', 'superseded')) AS state"
            ),
        )
    )


def _configure_refinement(
    env: Environment, feed: str, key: str, rules: Mapping, **options
) -> None:
    register_feed(env, feed, "parquet", dq_rules=json.dumps(rules))
    env.refinements.configure(feed, [key], **options)


def _load_and_refine(
    env: Environment, feeds: Mapping[str, DataFrame], *cutoffs: datetime
) -> list[datetime]:
    """For each period, append the feeds' rows to bronze and run silver. Return the end time of each run."""
    batches = {name: iter(split_by_time(df, *cutoffs)) for name, df in feeds.items()}
    run_end_times = []
    for _ in range(len(cutoffs) + 1):
        run_in_parallel(
            env.spark,
            lambda name: env.table(f"bronze.{name}").append(next(batches[name])),
            batches,
        )
        refine_all(env)
        run_end_times.append(env.clock())
    return run_end_times
