"""Lightweight models for ledger account classification and late payment risk."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.finance.ledger import LINE_KEY, is_not_void
from tierhouse.functions.text import tidy_code
from tierhouse.operators.joins import lookup
from tierhouse.operators.layout import repartition_if_small
from tierhouse.scratch import save

_LINE_FEATURES = ("description", "cost_center", "amount", "invoice_id")

# The account model has one weight per account and hashed token.
_NUM_TOKEN_BUCKETS = 2048

# Smoothing weights: the invoice count at which a group's observed late rate and its prior have equal weight.
_CHANNEL_PRIOR_WEIGHT = 20
_CUSTOMER_PRIOR_WEIGHT = 4


def suggest_accounts(
    lines: DataFrame,
    accounts: DataFrame,
    train_filter: Column,
    max_lines: int = 100_000,
) -> DataFrame:
    """Train on lines that have a valid account code and match `train_filter`, then predict accounts for the rest.

    The model is naive Bayes over description unigrams and bigrams, the cost center, the sign and magnitude of the
    amount, and whether the line references an invoice. A line's own account code is never a feature. needs_repair
    flags invalid codes. Training uses a deterministic sample of at most `max_lines` lines.
    """
    valid_accounts = accounts.select("account_code", F.lit(True).alias("valid"))
    flagged_lines = lookup(lines, valid_accounts, ["account_code"]).select(
        *LINE_KEY,
        "account_code",
        F.isnull("valid").alias("needs_repair"),
        (F.isnotnull("valid") & train_filter).alias("trains"),
        *_LINE_FEATURES,
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_TOKEN_BUCKETS,
        binary=True,
        inputCol="tokens",
        outputCol="features",
    )
    flagged_lines = save(flagged_lines).rows
    sample = save(
        flagged_lines.where("trains")
        .orderBy(F.xxhash64(*LINE_KEY), *LINE_KEY)
        .limit(max_lines)
    ).rows
    training_data, scoring_data = (
        hashing_tf.transform(df.withColumn("tokens", _build_line_tokens()))
        for df in (repartition_if_small(sample), flagged_lines.where("NOT trains"))
    )
    codes = sorted(
        code for (code,) in sample.select("account_code").distinct().collect()
    )
    if len(codes) > 1:
        labeled = StringIndexerModel.from_labels(
            codes, "account_code", "label"
        ).transform(training_data)
        model = NaiveBayes(smoothing=0.1, rawPredictionCol="", probabilityCol="").fit(
            labeled
        )
        label_converter = IndexToString(
            inputCol="prediction", outputCol="suggested_code", labels=codes
        )
        predictions = label_converter.transform(model.transform(scoring_data))
    else:
        predictions = scoring_data.withColumn(
            "suggested_code", F.lit(codes[0] if codes else None).cast("string")
        )
    return predictions.select(
        *LINE_KEY, "account_code", "needs_repair", "suggested_code"
    )


def _build_line_tokens() -> Column:
    unigrams = F.regexp_extract_all(
        F.lower(F.coalesce("description", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    bigrams = F.regexp_extract_all(
        F.array_join(unigrams, " "), F.lit(r"(?:^| )(?=(\S+ \S+))"), 1
    )
    categorical_tokens = F.array(
        F.concat_ws("/", F.lit("center/"), tidy_code("cost_center")),
        F.concat_ws(
            "/", F.lit("amount/"), F.col("amount") > 0, F.floor(F.log(F.abs("amount")))
        ),
        F.concat_ws(
            "/", F.lit("invoice/"), F.isnotnull("invoice_id"), F.col("amount") > 0
        ),
    )
    return F.concat(unigrams, bigrams, categorical_tokens)


def with_paid_late(invoices: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return invoices with an amount due, flagging those not paid in full by the due date as paid_late."""
    due_invoices = invoices.where(
        is_not_void() & F.isnotnull("due_date") & (F.col("amount") > 0)
    )
    daily_receipts = receipts.groupBy("invoice_id", "received_on").agg(
        F.sum("amount").alias("received")
    )
    return (
        due_invoices.join(daily_receipts, "invoice_id", "left")
        .groupBy("invoice_id", "customer_id", "due_date", "channel", "status", "amount")
        .agg(
            F.expr(
                "zeroifnull(sum(if(received_on <= due_date, received, NULL))) < amount AS paid_late"
            )
        )
    )


def predict_late_payment_risk(
    invoices: DataFrame, receipts: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on invoices due before `cutoff_date` and predict the late payment probability of the rest.

    The base rate is the late rate for the invoice's channel and status, smoothed towards the overall rate for small
    groups. Its odds are then scaled by the customer's observed-to-expected odds ratio. Training uses only the
    outcomes of the earlier invoices, so receipts on or after the cutoff cannot leak into the model.
    """
    labeled = save(with_paid_late(invoices, receipts)).rows
    before_cutoff = F.col("due_date") < F.lit(cutoff_date)
    history = labeled.where(before_cutoff)
    group_keys = ["channel", "status"]

    overall_rate = history.selectExpr(
        "(count_if(paid_late) + 1) / (count(1) + 2)"
    ).scalar()
    group_counts = history.groupBy(*group_keys).agg(
        F.count_if("paid_late").alias("late"), F.count("*").alias("seen")
    )
    base_rate = (F.col("late") + _CHANNEL_PRIOR_WEIGHT * overall_rate) / (
        F.col("seen") + _CHANNEL_PRIOR_WEIGHT
    )
    base_rates = save(group_counts.select(*group_keys, base_rate.alias("base"))).rows

    prior = _CUSTOMER_PRIOR_WEIGHT / 2
    late_ratio = (F.count_if("paid_late") + prior) / (F.sum("base") + prior)
    on_time_ratio = (F.count_if(~F.col("paid_late")) + prior) / (
        F.sum(1 - F.col("base")) + prior
    )
    odds_ratios = (
        lookup(history, base_rates, group_keys, match_nulls=True)
        .groupBy("customer_id")
        .agg((late_ratio / on_time_ratio).alias("habit"))
    )

    scored = lookup(
        lookup(labeled.where(~before_cutoff), base_rates, group_keys, match_nulls=True),
        odds_ratios,
        ["customer_id"],
    )
    scored = scored.withColumn("base", F.coalesce("base", overall_rate)).fillna(
        {"habit": 1.0}
    )
    risk_expr = "habit * base / (habit * base + 1 - base) AS late_risk"
    return scored.selectExpr(
        "invoice_id", "customer_id", "due_date", "paid_late", risk_expr
    )
