"""Jobs that profile the ledger to help choose data quality rules and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.finance.ledger import get_current_lines
from tierhouse.functions.times import month_start
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import OCTOBER, read_feed, split_by_time
from tierhouse.plans.replay import create_environment
from tierhouse.quality.profiling import (
    check_learned_ranges,
    profile_columns,
    estimate_distinct_counts,
    learn_ranges,
)
from tierhouse.scratch import save


@job
def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact null count, distinct count, min, max and mode of each non-metadata ledger column."""
    ledger_df = read_feed(spark, data_dir, "gl_transactions")
    return profile_columns(
        ledger_df, ledger_df.drop("record_id", "file_name", "landed_at").columns
    )


@job
def ledger_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of ledger columns, per month and overall, to help choose merge and clustering keys."""
    ledger_df = read_feed(spark, data_dir, "gl_transactions").withColumn(
        "month_start", month_start("landed_at")
    )
    columns = [
        "journal_id",
        "invoice_id",
        "account_code",
        "posting_date",
        "amount",
        "description",
    ]
    return estimate_distinct_counts(ledger_df, columns, "month_start")


@job
def learned_amount_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and store an amount range per account from Q1-Q3 data, then validate Q4 against it."""
    lines_df = get_current_lines(read_feed(spark, data_dir, "gl_transactions")).select(
        "account_code", "amount", "landed_at"
    )
    training_df, validation_df = split_by_time(save(lines_df.dropna()).rows, OCTOBER)
    rules_table = create_environment(spark).table("config.learned_rules")
    rules_table.replace(learn_ranges(training_df, ["account_code"], "amount"))
    return check_learned_ranges(
        validation_df, rules_table.read(), ["account_code"], "amount"
    ).selectExpr(
        "account_code",
        "value_count AS training_lines",
        "min_value",
        "max_value",
        "checked AS checked_lines",
        "violations",
    )
