"""Accounts payable transformations. A negative invoice amount is a credit note.

Invoice volume is skewed towards a few vendors, so invoices are aggregated by vendor before joining vendor data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.finance.ledger import is_not_void, aggregate_payables_postings
from tierhouse.functions.columns import all_not_null
from tierhouse.functions.money import (
    AGING_BUCKETS,
    assign_aging_bucket,
    cast_to_total_type,
    total,
)
from tierhouse.functions.text import normalize_alphanumeric, tidy_code
from tierhouse.functions.times import month_start
from tierhouse.operators.aggregates import aggregate_grouping_sets
from tierhouse.operators.components import with_connected_components
from tierhouse.operators.dedup import get_latest_rows
from tierhouse.operators.joins import lookup
from tierhouse.scratch import save


def current_invoices(records: DataFrame) -> DataFrame:
    return get_latest_rows(
        records.where("invoice_id IS NOT NULL"), ["invoice_id"], "record_id"
    )


def current_vendors(records: DataFrame) -> DataFrame:
    return get_latest_rows(
        records.where("vendor_id IS NOT NULL"), ["vendor_id"], "record_id"
    )


def unpaid() -> Column:
    return F.col("status").isin("open", "on_hold")


def build_spend_rollup(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Roll up spend and unpaid amounts by country and vendor, by country, and overall."""
    by_vendor = (
        invoices.where(is_not_void())
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("invoices"),
            total("amount").alias("spend"),
            total("amount", unpaid()).alias("unpaid"),
        )
    )
    return aggregate_grouping_sets(
        lookup(by_vendor, vendors.select("vendor_id", "country"), ["vendor_id"]),
        {"vendor": ["country", "vendor_id"], "country": ["country"], "total": []},
        invoice_count=F.zeroifnull(F.sum("invoices")),
        spend=total("spend"),
        unpaid=total("unpaid"),
    )


def get_top_vendors(
    invoices: DataFrame, vendors: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each company's `top_n` vendors by spend, with their share of its total spend.

    Spark pushes the row_number filter below the shuffle, so each task emits only its local `top_n` per company.
    """
    spend = (
        invoices.where(is_not_void() & all_not_null(["vendor_id", "amount"]))
        .groupBy("entity_code", "vendor_id")
        .agg(F.count("*").alias("invoice_count"), total("amount").alias("spend"))
    )
    rank = F.row_number().over(
        Window.partitionBy("entity_code").orderBy(F.desc("spend"), "vendor_id")
    )
    top_vendors = spend.withColumn("spend_rank", rank).where(
        F.col("spend_rank") <= top_n
    )
    company_totals = spend.groupBy("entity_code").agg(F.sum("spend").alias("all_spend"))
    enriched = lookup(
        top_vendors, vendors.select("vendor_id", "vendor_name"), ["vendor_id"]
    )
    return lookup(
        enriched, company_totals, ["entity_code"], match_nulls=True
    ).selectExpr(
        "entity_code",
        "spend_rank",
        "vendor_id",
        "vendor_name",
        "invoice_count",
        "spend",
        "try_divide(double(spend), double(all_spend)) AS spend_share",
    )


def build_aging_report(invoices: DataFrame, as_of: date) -> DataFrame:
    """Sum each vendor's unpaid invoices by aging bucket as of the given date."""
    outstanding = invoices.where(
        unpaid() & (F.isnull("invoice_date") | (F.col("invoice_date") <= F.lit(as_of)))
    )
    return (
        outstanding.withColumn("bucket", assign_aging_bucket("due_date", F.lit(as_of)))
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("invoice_count"),
            *(
                total("amount", F.col("bucket") == name).alias(name)
                for name in AGING_BUCKETS
            ),
            total("amount").alias("total_unpaid"),
        )
    )


def find_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Find duplicate invoices by vendor, normalized number and amount, linking each to the earliest one only."""
    match_keys = ["vendor_id", "clean_number", "amount"]
    candidates = invoices.where(is_not_void()).withColumn(
        "clean_number", normalize_alphanumeric("invoice_number")
    )
    candidates = candidates.selectExpr(
        "invoice_id", *match_keys, "invoice_date", "status <=> 'paid' AS paid"
    ).dropna(subset=match_keys)
    earliest_expr = "min(struct(invoice_date IS NULL AS undated, invoice_date, invoice_id, paid)) AS original"
    originals = (
        candidates.groupBy(*match_keys)
        .agg(F.expr(earliest_expr), F.expr("count(1) AS entries"))
        .where("entries > 1")
    )
    return (
        lookup(candidates, originals, match_keys, "inner")
        .where("invoice_id != original.invoice_id")
        .selectExpr(
            "invoice_id",
            *match_keys,
            "original.invoice_id AS original_invoice_id",
            "datediff(invoice_date, original.invoice_date) AS days_apart",
            "paid AND original.paid AS both_paid",
        )
    )


def reconcile_invoices(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile invoices against ledger postings as matched, amount_differs, not_posted or no_invoice."""
    invoiced_amount = F.zeroifnull(F.when(is_not_void(), F.col("amount"))).cast(
        invoices.schema["amount"].dataType
    )
    outcome_expr = """
        CASE WHEN invoiced IS NULL THEN 'no_invoice' WHEN posted IS NULL THEN 'not_posted'
             WHEN difference = 0 THEN 'matched' ELSE 'amount_differs' END
    """
    return (
        invoices.select("invoice_id", invoiced_amount.alias("invoiced"))
        .join(aggregate_payables_postings(lines), "invoice_id", "full")
        .withColumn(
            "difference",
            cast_to_total_type(F.zeroifnull("invoiced") - F.zeroifnull("posted")),
        )
        .withColumn("outcome", F.expr(outcome_expr))
    )


def monthly_payables(
    invoices: DataFrame, vendors: DataFrame, lines: DataFrame
) -> DataFrame:
    """Sum invoiced amounts and their ledger postings by vendor and invoice month."""
    monthly_totals = (
        invoices.where(is_not_void())
        .join(aggregate_payables_postings(lines), "invoice_id", "left")
        .groupBy("vendor_id", month_start("invoice_date").alias("month_start"))
        .agg(
            F.count("*").alias("invoice_count"),
            total("amount").alias("invoiced"),
            total("posted").alias("posted"),
        )
    )
    enriched = lookup(
        monthly_totals, vendors.select("vendor_id", "vendor_name"), ["vendor_id"]
    )
    return enriched.select(
        "vendor_id", "month_start", "vendor_name", "invoice_count", "invoiced", "posted"
    )


def resolve_vendor_entities(vendors: DataFrame) -> DataFrame:
    """Group vendors that are transitively linked by a shared tax or bank reference.

    Each vendor is returned with its group's lowest vendor ID as master_vendor_id, and the group size.
    """
    vendor_details = save(
        vendors.select("vendor_id", "vendor_name", "tax_ref", "bank_ref")
    ).rows
    components = with_connected_components(
        vendor_details, "vendor_id", [tidy_code("tax_ref"), tidy_code("bank_ref")]
    )
    return components.selectExpr(
        "vendor_id", "vendor_name", "group_id AS master_vendor_id", "group_size"
    )
