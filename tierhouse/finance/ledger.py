"""General ledger transformations. Debits are positive and credits are negative."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import all_not_null
from tierhouse.functions.money import cast_to_total_type, sum_credits, sum_debits, total
from tierhouse.functions.text import trim_to_null, tidy_code
from tierhouse.functions.times import month_start
from tierhouse.operators.aggregates import aggregate_grouping_sets
from tierhouse.operators.dedup import get_latest_rows
from tierhouse.operators.hierarchy import subtree_totals
from tierhouse.operators.joins import lookup
from tierhouse.scratch import save

LINE_KEY = ("journal_id", "line_no")
PAYABLES_ACCOUNT = "L2100"
AMOUNT_LIMIT = 9_999_999


def get_current_lines(records: DataFrame) -> DataFrame:
    """Return the latest record per journal line, with account_code normalized to match the chart of accounts."""
    lines = get_latest_rows(
        records.where(all_not_null(LINE_KEY)), LINE_KEY, "record_id"
    )
    return lines.withColumn("account_code", tidy_code("account_code"))


def cleanse_lines(records: DataFrame) -> DataFrame:
    trimmed_cols = {
        name: trim_to_null(name)
        for name in ("entity_code", "cost_center", "description")
    }
    return records.withColumns(
        {**trimmed_cols, "account_code": tidy_code("account_code")}
    )


def with_account_type(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    return lookup(
        lines, accounts.select("account_code", "account_type"), ["account_code"]
    )


def is_not_void() -> Column:
    """Return true for invoices that are not void, including those with a null status."""
    return ~F.col("status").eqNullSafe("void")


def compute_monthly_totals(documents: DataFrame, date_col: str) -> DataFrame:
    """Count and sum ledger lines or invoices by company and month."""
    return documents.groupBy(
        "entity_code", month_start(date_col).alias("month_start")
    ).agg(
        F.count("*").alias("document_count"),
        sum_debits("amount").alias("positive_total"),
        total("amount", F.col("amount") < 0).alias("negative_total"),
        total("amount").alias("net_total"),
    )


def build_ledger_rollup(lines: DataFrame) -> DataFrame:
    """Roll up debits and credits by account and month, by account, and overall.

    Subtotals are computed from the monthly aggregates rather than from individual lines.
    """
    monthly_totals = lines.groupBy(
        "account_code", month_start("posting_date").alias("month_start")
    ).agg(
        F.count("*").alias("line_count"),
        sum_debits("amount").alias("debit"),
        sum_credits("amount").alias("credit"),
    )
    return aggregate_grouping_sets(
        monthly_totals,
        {
            "month": ["account_code", "month_start"],
            "account": ["account_code"],
            "total": [],
        },
        line_count=F.zeroifnull(F.sum("line_count")),
        debit=total("debit"),
        credit=total("credit"),
        net=cast_to_total_type(total("debit") - total("credit")),
    )


def build_trial_balance(lines: DataFrame, year: int) -> DataFrame:
    """Return twelve monthly balances for each company and account with postings up to the end of `year`.

    Postings from prior years make up January's opening balance.
    """
    period = F.when(F.year("posting_date") == year, F.month("posting_date")).otherwise(
        0
    )
    account_periods = (
        lines.where(F.col("posting_date") < F.lit(date(year + 1, 1, 1)))
        .groupBy("entity_code", "account_code", period.alias("place"))
        .agg(sum_debits("amount").alias("debit"), sum_credits("amount").alias("credit"))
        .groupBy("entity_code", "account_code")
        .agg(
            F.collect_list(F.struct("place", "debit", "credit")).alias("periods")
        )  # At most 12 months + opening.
    )

    def sum_periods(amount_expr: str, comparison_op: str) -> Column:
        amounts = F.expr(
            f"transform(filter(periods, p -> p.place {comparison_op} month), p -> {amount_expr})"
        )
        return F.aggregate(
            amounts,
            cast_to_total_type(F.lit(0)),
            lambda acc, amount: cast_to_total_type(acc + amount),
        )

    return (
        account_periods.withColumn("month", F.expr("explode(sequence(1, 12))"))
        .select(
            "entity_code",
            "account_code",
            F.make_date(F.lit(year), "month", F.lit(1)).alias("month_start"),
            sum_periods("p.debit - p.credit", "<").alias("opening"),
            sum_periods("p.debit", "=").alias("debit"),
            sum_periods("p.credit", "=").alias("credit"),
        )
        .withColumn("closing", cast_to_total_type(F.expr("opening + debit - credit")))
    )


def aggregate_account_hierarchy(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's own net amount, plus the account count, line count and net amount of its subtree."""
    account_totals = lines.groupBy("account_code").agg(
        F.count("*").alias("lines"), total("amount").alias("net")
    )
    hierarchy = lookup(accounts, account_totals, ["account_code"]).select(
        "account_code",
        "account_name",
        "parent_code",
        F.expr("1L AS subtree_accounts"),
        F.zeroifnull("lines").alias("total_lines"),
        cast_to_total_type(F.zeroifnull("net")).alias("total_net"),
    )
    hierarchy = save(hierarchy).rows
    totals = subtree_totals(
        hierarchy,
        "account_code",
        "parent_code",
        ["subtree_accounts", "total_lines", "total_net"],
    )
    account_details = hierarchy.selectExpr(
        "account_code", "account_name", "total_net AS own_net"
    )
    return lookup(account_details, totals, ["account_code"]).select(
        "account_code",
        "account_name",
        "subtree_accounts",
        "own_net",
        "total_lines",
        "total_net",
    )


def find_unbalanced_journals(lines: DataFrame) -> DataFrame:
    """Return journals that do not sum to zero or contain null amounts; has_gap flags missing line numbers."""
    journals = lines.groupBy("journal_id").agg(
        F.expr("count(1) AS line_count"),
        F.expr("count_if(amount IS NULL) AS null_amounts"),
        sum_debits("amount").alias("debit"),
        sum_credits("amount").alias("credit"),
        total("amount").alias("imbalance"),
        F.expr("min(line_no) != 1 OR max(line_no) != count(1) AS has_gap"),
    )
    return journals.where("imbalance != 0 OR null_amounts > 0")


def aggregate_payables_postings(lines: DataFrame) -> DataFrame:
    """Sum payables account postings by invoice_id into `posted`, negated so that liabilities are positive."""
    postings = lines.where(
        F.isnotnull("invoice_id") & (tidy_code("account_code") == PAYABLES_ACCOUNT)
    )
    return postings.groupBy("invoice_id").agg(total(-F.col("amount")).alias("posted"))
