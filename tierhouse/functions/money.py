"""Exact decimal aggregations for monetary amounts, and aging buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import column

# Inclusive upper bound of each aging bucket, in days overdue.
_BUCKET_LIMITS = {"not_due": 0, "days_1_30": 30, "days_31_60": 60, "days_61_90": 90}
AGING_BUCKETS = (*_BUCKET_LIMITS, "over_90", "no_due_date")


def cast_to_total_type(amount: str | Column) -> Column:
    """Cast an amount to the decimal type used for all totals."""
    return column(amount).cast("decimal(38,2)")


def total(amount: str | Column, condition: Column | None = None) -> Column:
    """Sum the non-null amounts that satisfy `condition`, returning 0 if there are none."""
    filtered_amount = (
        column(amount) if condition is None else F.when(condition, column(amount))
    )
    return cast_to_total_type(F.zeroifnull(F.sum(filtered_amount)))


def sum_debits(amount_col: str) -> Column:
    return total(amount_col, column(amount_col) > 0)


def sum_credits(amount_col: str) -> Column:
    """Sum the negative amounts and return the result as a positive number."""
    return total(-column(amount_col), column(amount_col) < 0)


def assign_aging_bucket(due_date: str | Column, as_of: Column) -> Column:
    """Return the `AGING_BUCKETS` label for a due date, relative to the `as_of` date."""
    days_overdue = F.datediff(as_of, column(due_date))
    bucket = F.when(days_overdue.isNull(), "no_due_date")
    for name, max_days in _BUCKET_LIMITS.items():
        bucket = bucket.when(days_overdue <= max_days, name)
    return bucket.otherwise("over_90")
