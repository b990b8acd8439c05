"""Accounts receivable transformations. A negative receipt is a bounced payment."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.finance.ledger import is_not_void
from tierhouse.functions.columns import all_not_null
from tierhouse.functions.money import assign_aging_bucket, total
from tierhouse.operators.aggregates import aggregate_grouping_sets
from tierhouse.operators.dedup import get_latest_rows, deduplicate_by_id
from tierhouse.operators.joins import lookup


def deduplicate_invoices(records: DataFrame) -> DataFrame:
    """Deduplicate by invoice_id. Invoices are immutable, so rows with the same ID are exact duplicates."""
    return deduplicate_by_id(records, "invoice_id")


def get_current_customers(changes: DataFrame) -> DataFrame:
    return get_latest_rows(
        changes.where("customer_id IS NOT NULL"),
        ["customer_id"],
        "changed_at",
        "record_id",
    )


def build_open_receivables_cube(
    invoices: DataFrame, receipts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate open receivables by customer segment and invoice status, including all subtotals."""
    receipt_totals = receipts.groupBy("invoice_id").agg(F.sum("amount").alias("paid"))
    by_customer = (
        invoices.where(is_not_void())
        .join(receipt_totals, "invoice_id", "left")
        .withColumn("open_amount", F.col("amount") - F.zeroifnull("paid"))
        .where("open_amount > 0")
        .groupBy("customer_id", "status")
        .agg(
            F.count("*").alias("invoices"),
            total("amount").alias("billed"),
            total("open_amount").alias("open_amount"),
        )
    )
    return aggregate_grouping_sets(
        lookup(
            by_customer, customers.select("customer_id", "segment"), ["customer_id"]
        ),
        {
            "detail": ["segment", "status"],
            "segment": ["segment"],
            "status": ["status"],
            "total": [],
        },
        invoice_count=F.zeroifnull(F.sum("invoices")),
        customer_count=F.countDistinct("customer_id"),
        billed=total("billed"),
        open_amount=total("open_amount"),
    )


def compute_month_end_aging(
    invoices: DataFrame, receipts: DataFrame, year: int
) -> DataFrame:
    """Aggregate each company's open invoices by aging bucket as of every month end in `year`.

    Receipts are pre-aggregated into twelve running totals per invoice, so the join is one-to-one.
    """
    month_ends = [
        date(year, month, calendar.monthrange(year, month)[1]) for month in range(1, 13)
    ]
    cumulative_receipts = receipts.groupBy("invoice_id").agg(
        *(
            F.expr(
                f"sum(if(received_on <= DATE'{end}', amount, NULL)) AS paid_{end.month}"
            )
            for end in month_ends
        )
    )
    stack_args = ", ".join(f"DATE'{end}', paid_{end.month}" for end in month_ends)
    return (
        invoices.where(is_not_void() & all_not_null(["amount", "invoice_date"]))
        .join(cumulative_receipts, "invoice_id", "left")
        .selectExpr(
            "entity_code",
            "invoice_date",
            "due_date",
            "amount",
            f"stack(12, {stack_args}) AS (month_end, paid)",
        )
        .withColumn("balance", F.col("amount") - F.zeroifnull("paid"))
        .where("invoice_date <= month_end AND balance > 0")
        .groupBy(
            "month_end",
            "entity_code",
            assign_aging_bucket("due_date", F.col("month_end")).alias("bucket"),
        )
        .agg(F.count("*").alias("invoice_count"), total("balance").alias("open_amount"))
    )
