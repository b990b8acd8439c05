"""Jobs that transform raw records into cleansed, typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.finance import ledger, payables, predictions
from tierhouse.finance.purchasing import (
    CLAIM_PARSERS,
    cleanse_claims,
    parse_order_lines,
)
from tierhouse.functions.times import moment
from tierhouse.layers.silver import SilverTable, refine, write_cleansed
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import JULY, OCTOBER, read_feed, split_by_time
from tierhouse.plans.replay import create_environment
from tierhouse.quality.rules import InRange, NotNull, ForeignKey
from tierhouse.sources.archive import files_under, numbered_lines


@job
def refine_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger into silver in two runs that cleanse records, quarantine invalid ones and upsert the rest."""
    env = create_environment(spark).set_up()
    accounts_df = read_feed(spark, data_dir, "gl_accounts")
    table_spec = SilverTable(
        "gl_transactions",
        ledger.LINE_KEY,
        rules=[
            NotNull("account_code"),
            ForeignKey("account_code", "gl_accounts", "account_code"),
            InRange("amount", -ledger.AMOUNT_LIMIT, ledger.AMOUNT_LIMIT),
        ],
        lookups={"gl_accounts": accounts_df},
        cleanse=ledger.cleanse_lines,
        enrich=lambda valid_df: ledger.with_account_type(valid_df, accounts_df),
    )
    ledger_df = read_feed(spark, data_dir, "gl_transactions")
    for batch_df in split_by_time(ledger_df, JULY):
        refine(env, table_spec, batch_df)
    return (
        env.table(table_spec.name)
        .read()
        .select(*ledger_df.drop("file_name", "landed_at").columns, "account_type")
    )


@job
def typed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse and parse manually entered expense claims, reporting every rejected value."""
    env = create_environment(spark).set_up()
    claims_df = cleanse_claims(read_feed(spark, data_dir, "expense_claims"))
    return write_cleansed(env, "expense_claims", claims_df, CLAIM_PARSERS).drop(
        "file_name", "landed_at"
    )


@job
def rejected_claim_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rejected values per expense claim column, as logged by the silver run."""
    env = create_environment(spark).set_up()
    write_cleansed(
        env,
        "expense_claims",
        cleanse_claims(read_feed(spark, data_dir, "expense_claims")),
        CLAIM_PARSERS,
    )
    return env.checks.read().select("check_name", "observed", "passed")


@job
def flat_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest nested JSON record of each purchase order into a typed table with one row per order line."""
    json_df = numbered_lines(
        files_under(
            read_feed(spark, data_dir, "landing_files"), "landing/purchase_orders/"
        )
    )
    table = create_environment(spark).table("silver.purchase_order_lines")
    table.replace(parse_order_lines(json_df, "landed_at", "file_path", "line_no"))
    return table.read()


@job
def vendor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve vendor IDs into entities by transitively matching on shared tax or bank details."""
    return payables.resolve_vendor_entities(
        payables.current_vendors(read_feed(spark, data_dir, "vendor_master"))
    )


@job
def suggested_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on coded Q1-Q3 ledger lines and suggest accounts for later and miscoded lines."""
    lines_df = ledger.get_current_lines(read_feed(spark, data_dir, "gl_transactions"))
    accounts_df = read_feed(spark, data_dir, "gl_accounts")
    return predictions.suggest_accounts(
        lines_df, accounts_df, F.col("landed_at") < moment(OCTOBER)
    )
