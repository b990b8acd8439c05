"""Jobs that bulk-update the control table and inspect source schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.control.sources import ControlTable, get_latest_registrations
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import read_feed
from tierhouse.plans.replay import create_environment
from tierhouse.sources import inspection


@job
def register_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register sources in bulk and return one row per call with its validation result and applied defaults."""
    results_df = _new_control_table(spark).register_all(
        read_feed(spark, data_dir, "control_calls")
    )
    accepted_value_exprs = (
        f"if(error_message IS NULL, {name}, NULL) AS {name}"
        for name in ("header", "is_active", "created_at")
    )
    return results_df.selectExpr(
        "call_id",
        "source_id",
        "error_message IS NULL AS accepted",
        "error_message",
        *accepted_value_exprs,
    )


@job
def sources_after_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all registrations, deactivations and watermark updates, and return each source's final configuration."""
    return _replay_control_calls(spark, data_dir).stored()


@job
def active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all control calls and return the active sources that the next bronze job would load."""
    return _replay_control_calls(spark, data_dir).active()


@job
def inferred_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every registered CSV source from its files and write it to the schema registry."""
    sources_df = get_latest_registrations(read_feed(spark, data_dir, "file_sources"))
    registry = create_environment(spark).table("config.source_schemas")
    registry.replace(
        inspection.inferred_columns(
            read_feed(spark, data_dir, "landing_files"), sources_df
        )
    )
    return registry.read()


@job
def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header columns added, removed or reordered in each file compared with the source's previous file."""
    sources_df = get_latest_registrations(read_feed(spark, data_dir, "file_sources"))
    return inspection.header_drift(
        read_feed(spark, data_dir, "landing_files"), sources_df
    )


def _new_control_table(spark: SparkSession) -> ControlTable:
    control = create_environment(spark).control
    control.set_up()
    return control


def _replay_control_calls(spark: SparkSession, data_dir: str) -> ControlTable:
    control = _new_control_table(spark)
    control.add_rows(read_feed(spark, data_dir, "file_sources"))
    control.apply_all(read_feed(spark, data_dir, "control_calls"))
    return control
