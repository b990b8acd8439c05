"""Ledger, payables and receivables reports over the current state of the feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.finance import ledger, payables, predictions, receivables
from tierhouse.functions.text import tidy_code
from tierhouse.functions.times import month_start
from tierhouse.layers.gold import IncrementalTotals, publish, publish_all
from tierhouse.operators.joins import union_all
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import DECEMBER, OCTOBER, YEAR, read_feed, split_by_time
from tierhouse.plans.replay import create_environment


@job
def monthly_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the gold tables of monthly ledger, payables and receivables totals per company."""
    tables = {
        "gl": ledger.compute_monthly_totals(_lines(spark, data_dir), "posting_date"),
        "ap": ledger.compute_monthly_totals(
            _read_supplier_invoices(spark, data_dir).where(ledger.is_not_void()),
            "invoice_date",
        ),
        "ar": ledger.compute_monthly_totals(
            _read_customer_invoices(spark, data_dir).where(ledger.is_not_void()),
            "invoice_date",
        ),
    }
    published = publish_all(
        create_environment(spark).set_up(),
        {f"{name}_monthly": df for name, df in tables.items()},
    )
    return union_all(
        published[f"{name}_monthly"].select(F.lit(name).alias("ledger"), "*")
        for name in tables
    )


@job
def ledger_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ledger totals by account and month, with account subtotals and a grand total."""
    return publish(
        create_environment(spark).set_up(),
        "gl_rollup",
        ledger.build_ledger_rollup(_lines(spark, data_dir)),
    )


@job
def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly trial balance per company and account, with opening and closing balances."""
    return ledger.build_trial_balance(_lines(spark, data_dir), YEAR)


@job
def account_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ledger amounts up the chart of accounts hierarchy for financial statements."""
    return ledger.aggregate_account_hierarchy(
        _lines(spark, data_dir), read_feed(spark, data_dir, "gl_accounts")
    )


@job
def refreshed_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh monthly account totals with December's records and return the totals that changed."""
    env = create_environment(spark)
    group_exprs = {
        "account_code": tidy_code("account_code"),
        "month_start": month_start("posting_date"),
    }
    totals = IncrementalTotals(
        env.table("silver.gl_lines"),
        env.table("gold.gl_account_months"),
        ledger.LINE_KEY,
        list(group_exprs),
        classify=lambda df: df.withColumns(group_exprs),
    )
    for batch_df in split_by_time(
        read_feed(spark, data_dir, "gl_transactions"), DECEMBER
    ):
        totals.apply(batch_df)
    return totals.changes_since(0)


@job
def supplier_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish spend by country and vendor, with country subtotals and a grand total."""
    spend_df = payables.build_spend_rollup(
        _read_supplier_invoices(spark, data_dir), _read_vendors(spark, data_dir)
    )
    return publish(create_environment(spark).set_up(), "ap_rollup", spend_df)


@job
def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top ten vendors by spend, with their share of the total."""
    return payables.get_top_vendors(
        _read_supplier_invoices(spark, data_dir), _read_vendors(spark, data_dir)
    )


@job
def payables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year-end aging report of each vendor's unpaid invoices, bucketed by days overdue."""
    return payables.build_aging_report(
        _read_supplier_invoices(spark, data_dir), date(YEAR, 12, 31)
    )


@job
def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor invoices entered under multiple invoice IDs, which risk being paid twice."""
    return payables.find_duplicate_invoices(_read_supplier_invoices(spark, data_dir))


@job
def payables_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile vendor invoices against their postings to the ledger's payables account."""
    return payables.reconcile_invoices(
        _read_supplier_invoices(spark, data_dir), _lines(spark, data_dir)
    )


@job
def receivables_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube of open receivables by customer segment and invoice status, including all subtotals."""
    customers_df = receivables.get_current_customers(
        read_feed(spark, data_dir, "customer_feed")
    )
    receipts_df = read_feed(spark, data_dir, "ar_receipts")
    cube_df = receivables.build_open_receivables_cube(
        _read_customer_invoices(spark, data_dir), receipts_df, customers_df
    )
    return publish(create_environment(spark).set_up(), "ar_cube", cube_df)


@job
def receivables_month_end_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute receivables aging per company as of each month end."""
    receipts_df = read_feed(spark, data_dir, "ar_receipts")
    return receivables.compute_month_end_aging(
        _read_customer_invoices(spark, data_dir), receipts_df, YEAR
    )


@job
def late_payment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late payment risk for invoices due from October on, training on earlier ones, to guide collections."""
    receipts_df = read_feed(spark, data_dir, "ar_receipts")
    return predictions.predict_late_payment_risk(
        _read_customer_invoices(spark, data_dir), receipts_df, OCTOBER.date()
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.get_current_lines(read_feed(spark, data_dir, "gl_transactions"))


def _read_supplier_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return payables.current_invoices(read_feed(spark, data_dir, "ap_invoices"))


def _read_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return payables.current_vendors(read_feed(spark, data_dir, "vendor_master"))


def _read_customer_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return receivables.deduplicate_invoices(read_feed(spark, data_dir, "ar_invoices"))
