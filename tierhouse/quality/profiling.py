"""Data profiling to help define quality rules and choose keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import column, quoted
from tierhouse.operators.aggregates import exact_percentiles
from tierhouse.operators.joins import lookup, union_all
from tierhouse.session import create_small_dataframe

# 2**14 buckets give a standard error of 0.8 percent, using at most 8 KB per sketch.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact row, null and distinct counts, plus the min, max and most frequent value, for each column.

    All columns share one scan and one large shuffle. The data is unpivoted into one value column per data type,
    so values are compared in their native sort order and only the results are cast to strings.
    """
    types = {name: df.schema[name].dataType for name in columns}
    value_cols = {
        data_type: f"slot_{index}"
        for index, data_type in enumerate(dict.fromkeys(types.values()))
    }

    def build_stack_row(index: int, name: str) -> list[Column]:
        return [
            F.lit(index),
            *(
                (
                    column(name)
                    if data_type == types[name]
                    else F.lit(None).cast(data_type)
                )
                for data_type in value_cols
            ),
        ]

    def coalesce_as_string(template: str) -> str:
        return f"coalesce({', '.join(f'string({template.format(value_col)})' for value_col in value_cols.values())})"

    stack_args = [
        expr
        for index, name in enumerate(columns)
        for expr in build_stack_row(index, name)
    ]
    unpivoted_df = df.select(
        F.stack(F.lit(len(columns)), *stack_args).alias("place", *value_cols.values())
    )
    value_counts = unpivoted_df.groupBy("place", *value_cols.values()).agg(
        F.count("*").alias("n")
    )
    placeholder_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS place", "0L AS n"
    )
    has_value = " OR ".join(
        f"{value_col} IS NOT NULL" for value_col in value_cols.values()
    )
    return (
        union_all([value_counts, placeholder_df])
        .groupBy("place")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr(f"sum(if({has_value}, 0, n)) AS null_count"),
            F.expr(f"count_if({has_value}) AS distinct_count"),
            F.expr(f"{coalesce_as_string('min({})')} AS min_value"),
            F.expr(f"{coalesce_as_string('max({})')} AS max_value"),
            F.expr(
                f"min(if({has_value}, struct(-n AS rarity, {', '.join(value_cols.values())}), NULL)) AS top"
            ),
        )
        .select(
            F.get(F.lit(list(columns)), "place").alias("column_name"),
            "row_count",
            "null_count",
            "distinct_count",
            "min_value",
            "max_value",
            F.expr(f"{coalesce_as_string('top.{}')} AS top_value"),
            F.expr("zeroifnull(-top.rarity) AS top_count"),
        )
    )


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Compute non_null_rows and a HyperLogLog distinct_estimate for each column and group.

    `group_col` must be non-null, because a null group in the output represents the whole table.
    Only sketches are shuffled, and the table-level estimate comes from their union, so the data is scanned once.
    """
    sketches = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("n"),
            F.hll_sketch_agg(
                F.when(column(name).isNotNull(), F.xxhash64(column(name))), _SKETCH_BITS
            ).alias("sketch"),
        )
        for name in columns
    )
    sketches_df = (
        df.groupBy(quoted(group_col))
        .agg(F.array(*sketches).alias("_sketches"))
        .select(quoted(group_col), F.inline("_sketches"))
        .withColumn(group_col, F.explode(F.array(column(group_col), F.lit(None))))
    )
    placeholder_df = create_small_dataframe(
        df.sparkSession,
        ({"column_name": name} for name in columns),
        "column_name string",
    )
    return (
        union_all([sketches_df, placeholder_df])
        .groupBy("column_name", quoted(group_col))
        .agg(
            F.expr("zeroifnull(sum(n)) AS non_null_rows"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(sketch, true)) AS distinct_estimate"
            ),
        )
    )


def learn_ranges(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: tuple[int, int] = (1, 99),
    min_samples: int = 30,
) -> DataFrame:
    """Infer a range from two exact percentiles for each key with enough samples, and add it as JSON in dq_rules."""
    ranges = exact_percentiles(
        df, keys, value_col, min_value=percentiles[0], max_value=percentiles[1]
    )
    bounds = F.create_map(
        F.lit(value_col), F.expr("struct(min_value AS min, max_value AS max)")
    )
    rules_json = F.to_json(F.struct(bounds.alias("value_ranges")))
    return ranges.where(F.col("value_count") >= min_samples).withColumn(
        "dq_rules", rules_json
    )


def check_learned_ranges(
    df: DataFrame, ranges: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return `ranges` with per-key counts of the non-null (`checked`) and out-of-range (`violations`) values in `df`."""
    is_out_of_range = (column(value_col) < F.col("min_value")) | (
        column(value_col) > F.col("max_value")
    )
    bounds = ranges.select(*map(quoted, keys), "min_value", "max_value")
    counts = lookup(
        df.select(*map(quoted, [*keys, value_col])), bounds, keys, "inner"
    ).groupBy(*map(quoted, keys))
    counts = counts.agg(
        F.count(column(value_col)).alias("checked"),
        F.count_if(is_out_of_range).alias("violations"),
    )
    return lookup(ranges, counts, keys).fillna(0, ["checked", "violations"])
