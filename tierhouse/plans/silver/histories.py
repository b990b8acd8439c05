"""Jobs that build and query customer and vendor change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.finance.receivables import deduplicate_invoices
from tierhouse.operators.history import (
    DimensionSpec,
    as_of_join,
    build_scd2_history,
    diff_snapshots,
)
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import OCTOBER, read_feed, split_by_time
from tierhouse.plans.replay import split_by_period, create_environment
from tierhouse.tables.writes import load_by_key, merge_snapshot


@job
def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's segment, credit limit and country from the change feed."""
    changes_df = read_feed(spark, data_dir, "customer_feed").withColumn(
        "country", F.col("address.country")
    )
    customer_spec = DimensionSpec(
        ["customer_id"], "changed_at", ["segment", "credit_limit", "country"]
    )
    table = create_environment(spark).table("silver.customer_history")
    table.replace(build_scd2_history(changes_df, customer_spec))
    return table.read()


@job
def vendor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 vendor history from the first nine months, then merge each later snapshot into it."""
    vendor_spec = DimensionSpec(
        ["vendor_id"],
        "landed_at",
        ["vendor_name", "bank_ref", "country", "category", "terms_days"],
    )
    initial_df, incremental_df = split_by_time(
        read_feed(spark, data_dir, "vendor_master"), OCTOBER
    )
    table = create_environment(spark).table("silver.vendor_history")
    load_by_key(
        table,
        build_scd2_history(initial_df, vendor_spec).drop("version_no"),
        vendor_spec.keys,
    )
    for snapshot_df in split_by_period(incremental_df, F.col("landed_at")):
        merge_snapshot(table, snapshot_df, vendor_spec)
    return table.read().select(
        "vendor_id", "valid_from", *vendor_spec.tracked, "valid_to", "is_current"
    )


@job
def vendor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive full snapshots of the vendor master."""
    tracked_columns = [
        "vendor_name",
        "tax_ref",
        "bank_ref",
        "country",
        "category",
        "terms_days",
    ]
    vendor_spec = DimensionSpec(["vendor_id"], "landed_at", tracked_columns)
    return diff_snapshots(read_feed(spark, data_dir, "vendor_master"), vendor_spec)


@job
def invoices_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice to the customer's segment and credit limit as of the end of the invoice date."""
    invoices_df = deduplicate_invoices(read_feed(spark, data_dir, "ar_invoices"))
    return as_of_join(
        invoices_df.select("invoice_id", "customer_id", "invoice_date", "amount"),
        "invoice_id",
        F.date_add("invoice_date", 1).cast("timestamp_ntz"),
        read_feed(spark, data_dir, "customer_feed"),
        DimensionSpec(["customer_id"], "changed_at", ["segment", "credit_limit"]),
    )
