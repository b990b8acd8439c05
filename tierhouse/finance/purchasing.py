"""Parse and cleanse employee expense claims and purchase orders, which arrive as raw strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import with_column_evaluated_once
from tierhouse.functions.jsontext import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    extract_json_value,
)
from tierhouse.functions.text import (
    keyed_amount,
    keyed_date,
    keyed_flag,
    keyed_number,
    is_full_match,
)
from tierhouse.operators.cleanse import cleanse
from tierhouse.operators.dedup import get_latest_rows, deduplicate_by_id

CLAIM_PARSERS = {
    "claim_no": keyed_number,
    "claim_date": keyed_date,
    "amount": keyed_amount,
    "approved": keyed_flag,
}

_ORDER_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def cleanse_claims(records: DataFrame) -> DataFrame:
    """Deduplicate, cleanse and cast claim records, recording which columns had rejected values."""
    cleansed = cleanse(deduplicate_by_id(records, "record_id"), CLAIM_PARSERS)
    return cleansed.withColumns(
        {name: F.upper(name) for name in ("employee_ref", "account_code")}
    )


def parse_order_lines(records: DataFrame, *sequence_cols: str) -> DataFrame:
    """Parse the JSON in `raw_line` and explode each order's latest record, by `sequence_cols`, into order lines.

    Records that are not JSON objects with an integer order_id are skipped. An order without lines yields one row
    with line_no 0. Only the ID is parsed before deduplication.
    """
    order_id = extract_json_value(
        F.from_json("raw_line", "order_id variant", STRICT_JSON_OPTIONS)["order_id"],
        "bigint",
    )
    records_with_id = with_column_evaluated_once(
        records, "order_id", F.when(is_json_object("raw_line"), order_id)
    )
    orders = (
        get_latest_rows(
            records_with_id.where("order_id IS NOT NULL"), ["order_id"], *sequence_cols
        )
        .withColumn(
            "order",
            F.from_json(
                "raw_line",
                "ordered_at variant, supplier variant, lines variant",
                STRICT_JSON_OPTIONS,
            ),
        )
        .withColumn(
            "ordered_at", extract_json_value(F.col("order.ordered_at"), "string")
        )
    )
    parsed_orders = orders.select(
        "order_id",
        F.when(
            is_full_match(F.col("ordered_at"), _ORDER_TIMESTAMP_PATTERN),
            F.col("ordered_at").try_cast("timestamp_ntz"),
        ).alias("at"),
        extract_json_value(F.col("order.supplier"), "string", "$.name").alias(
            "supplier_name"
        ),
        extract_json_value(F.col("order.supplier"), "string", "$.country").alias(
            "supplier_country"
        ),
        extract_json_value(F.col("order.lines"), "array<variant>").alias("lines"),
    )
    lines = parsed_orders.select(
        "*", F.posexplode_outer("lines").alias("place", "line")
    ).select(
        "order_id",
        F.zeroifnull(F.col("place") + 1).alias("line_no"),
        F.col("at").alias("ordered_at"),
        "supplier_name",
        "supplier_country",
        extract_json_value(F.col("line"), "string", "$.sku").alias("sku"),
        extract_json_value(F.col("line"), "bigint", "$.quantity").alias("quantity"),
        extract_json_value(F.col("line"), "decimal(18,2)", "$.unit_price").alias(
            "unit_price"
        ),
    )
    return lines.withColumn(
        "line_amount", F.expr("CAST(quantity AS decimal(19,0)) * unit_price")
    )
