"""Jobs that validate the feeds against data quality rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.control.sources import apply_calls, get_latest_registrations
from tierhouse.finance import ledger
from tierhouse.finance.sources import INVOICE_RULES, LEDGER_RULES
from tierhouse.layers.silver import split_by_rules
from tierhouse.operators.dedup import deduplicate_by_id
from tierhouse.operators.joins import union_all
from tierhouse.operators.merge import find_merge_conflicts
from tierhouse.plans.catalog import job
from tierhouse.plans.feeds import DATA_FEEDS, JULY, read_feed, split_by_time
from tierhouse.plans.replay import create_environment
from tierhouse.quality.rules import InRange, ForeignKey, explode_rules, with_rule_state
from tierhouse.quality.validation import (
    FAILED_CHECKS,
    orphan_counts,
    out_of_range,
    validate,
    validate_sources,
)

INVOICE_RECORD_RULES = """{"null_cols": ["invoice_id", "vendor_id", "amount"],
                           "value_ranges": {"tax_rate": {"min": 0, "max": 0.25}},
                           "referential": {"vendor_id": "vendor_master.vendor_id"}}"""

RANGE_CHECKS = {
    "gl_transactions": InRange("amount", -ledger.AMOUNT_LIMIT, ledger.AMOUNT_LIMIT),
    "ap_invoices": InRange("tax_rate", 0, Decimal("0.25")),
    "vendor_master": InRange("terms_days", 1, 90),
    "expense_claims": InRange("amount", high=5000),
}
FOREIGN_KEY_CHECKS = [
    ("gl_transactions", ForeignKey("account_code", "gl_accounts", "account_code")),
    ("gl_transactions", ForeignKey("invoice_id", "ap_invoices", "invoice_id")),
    ("ap_invoices", ForeignKey("vendor_id", "vendor_master", "vendor_id")),
    ("ar_invoices", ForeignKey("customer_id", "customer_feed", "customer_id")),
    ("ar_receipts", ForeignKey("invoice_id", "ar_invoices", "invoice_id")),
]


@job
def validate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ledger in a single pass and return one row per check, with the overall suite result."""
    return validate(read_feed(spark, data_dir, "gl_transactions"), LEDGER_RULES)


@job
def validate_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each invoice file separately so that a bad file can be identified and returned to its sender."""
    results_df = validate(
        read_feed(spark, data_dir, "ap_invoices"), INVOICE_RULES, by=["file_name"]
    )
    return results_df.drop("total_checks").withColumnRenamed(
        "suite_passed", "file_passed"
    )


@job
def validate_active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each active feed against its rules in the control table, with a pass/fail result per source."""
    sources_df = get_latest_registrations(
        read_feed(spark, data_dir, "file_sources")
    ).where("is_active")
    return validate_sources(
        sources_df, {name: read_feed(spark, data_dir, name) for name in DATA_FEEDS}
    )


@job
def rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the rule sets of all registrations into one table of checks, including unparseable rules."""
    registrations_df = read_feed(spark, data_dir, "control_calls").where(
        "call_type = 'register'"
    )
    checks_df = explode_rules(registrations_df)
    return checks_df.select(
        "call_id", "check_name", "source_id", "min_value", "max_value", "lookup"
    )


@job
def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which active sources have data quality rules, along with the overall coverage ratio."""
    sources_df = apply_calls(
        read_feed(spark, data_dir, "file_sources"),
        read_feed(spark, data_dir, "control_calls"),
    )
    states_df = with_rule_state(sources_df.where("is_active")).select(
        "source_id", "rule_state"
    )
    return states_df.withColumn(
        "coverage", states_df.selectExpr("avg(int(rule_state = 'covered'))").scalar()
    )


@job
def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail range checks on decimal, floating-point, integer and string columns."""
    columns = ["record_id", "column_name", "file_name", "violation", "checked_value"]
    return union_all(
        out_of_range(read_feed(spark, data_dir, name), check).select(
            F.lit(name).alias("table_name"), *columns
        )
        for name, check in RANGE_CHECKS.items()
    ).distinct()


@job
def orphaned_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct values of each foreign key that have no match in the lookup table."""
    count_dfs = (
        orphan_counts(
            read_feed(spark, data_dir, name),
            fk,
            {fk.table: read_feed(spark, data_dir, fk.table)},
        ).select(
            F.lit(name).alias("table_name"), F.lit(fk.name).alias("check_name"), "*"
        )
        for name, fk in FOREIGN_KEY_CHECKS
    )
    return union_all(count_dfs).withColumn("passed", F.col("observed") == 0)


@job
def quarantine_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split vendor invoice records into valid and quarantine tables, listing every check that a record fails."""
    invoices_df = deduplicate_by_id(
        read_feed(spark, data_dir, "ap_invoices"), "record_id"
    )
    lookups = {"vendor_master": read_feed(spark, data_dir, "vendor_master")}
    env = create_environment(spark).set_up()
    valid_df, quarantined_df = split_by_rules(
        env, "ap_invoices", invoices_df, INVOICE_RECORD_RULES, lookups
    )
    columns = ["record_id", "invoice_id", "vendor_id", "amount", "file_name"]
    return valid_df.selectExpr(
        *columns, f"'' AS {FAILED_CHECKS}", "'valid' AS destination"
    ).union(quarantined_df.selectExpr(*columns, FAILED_CHECKS, "'quarantine'"))


@job
def unbalanced_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journals whose debits and credits do not balance after all corrections."""
    return ledger.find_unbalanced_journals(
        ledger.get_current_lines(read_feed(spark, data_dir, "gl_transactions"))
    )


@job
def invoice_merge_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null keys that would make the second half-year's invoice upsert fail or duplicate rows."""
    target_df, batch_df = split_by_time(read_feed(spark, data_dir, "ap_invoices"), JULY)
    return find_merge_conflicts(target_df, batch_df, ["invoice_id"], "record_id")
