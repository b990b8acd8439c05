"""Joins that avoid row fan-out and tolerate key skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tierhouse.functions.columns import alias_columns, column, all_not_null, quoted
from tierhouse.scratch import save


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per key. Null keys match only with `match_nulls`.

    There is no broadcast hint: Spark broadcasts the lookup table if it is small enough, and otherwise shuffles both
    sides and splits skewed partitions. Skew join optimization requires a dedicated shuffle on each side, which Spark
    would skip for a table just grouped by the join keys; joining on `<=>` forces that shuffle. If `df` also has one
    row per key, prefer a plain join, which reuses the existing partitioning.
    """
    if not match_nulls:
        lookup_df = lookup_df.where(all_not_null(keys))
    key_aliases = {key: f"_lookup_key_{i}" for i, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*map(quoted, keys)).distinct()


def semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows of `df` whose key exists in `other_df`."""
    return lookup(df, distinct_keys(other_df, keys), keys, "left_semi", match_nulls)


def bloom_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], n_buckets: int = 1 << 20
) -> DataFrame:
    """Return exactly the same rows as `semi_join`, for data that is cheaper to rescan than to shuffle, such as text.

    Joining only the keys builds two Bloom filters, one for the keys of `df` that exist in `other_df` and one for
    those that do not. They are broadcast as at most `n_buckets` narrow rows, regardless of the key count. A row that
    passes only one filter is resolved map-side. The rest are shuffled and joined: about 3% at 15 keys per bucket,
    and more as the filters saturate. `df` must be deterministic, because it is scanned more than once.
    """
    key_hash = F.xxhash64(*map(quoted, keys))
    bucket = F.pmod(key_hash, F.lit(n_buckets))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), bit)
            for bit in bit_positions
        ),
    )
    other_keys = distinct_keys(other_df, keys)

    flagged_keys = lookup(
        df.select(*map(quoted, keys)),
        other_keys.withColumn("_found", F.lit(True)),
        keys,
    )
    conditions = {"_present": F.isnotnull("_found"), "_absent": F.isnull("_found")}
    bitsets = {
        name: F.bit_or(F.when(condition, bitmask).otherwise(0))
        for name, condition in conditions.items()
    }
    bloom_filters = save(
        flagged_keys.groupBy(bucket.alias("_slot"))
        .agg(*alias_columns(bitsets))
        .where("_present != 0")
    ).rows

    maybe_present, maybe_absent = (
        F.col(name).bitwiseAND(bitmask) == bitmask for name in conditions
    )
    candidates = df.join(F.broadcast(bloom_filters), bucket == F.col("_slot")).where(
        maybe_present
    )
    # Use an inner join: Spark would push a semi join below the Bloom filters and shuffle every row.
    confirmed = lookup(candidates.where(maybe_absent), other_keys, keys, "inner")
    return candidates.where(~maybe_absent).union(confirmed).drop(*bloom_filters.columns)


def anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows of `df` whose key does not exist in `other_df`."""
    return lookup(df, distinct_keys(other_df, keys), keys, "left_anti", match_nulls)


def key_bounds_aggregates(key: str) -> dict[str, Column]:
    """Return min and max aggregates for `filter_to_key_range`, which can be collected as metrics during a write."""
    return {
        "low": F.min(column(key)).cast("string"),
        "high": F.max(column(key)).cast("string"),
    }


def filter_to_key_range(
    df: DataFrame, other_df: DataFrame, key: str, bounds: Mapping | None = None
) -> DataFrame:
    """Before a join on `key`, drop rows outside the key range of `other_df`, using precomputed `bounds` if given.

    The bounds are inlined as literals so that predicate pushdown can skip Parquet row groups and pages.
    """
    data_type = other_df.select(column(key)).schema[0].dataType
    if not isinstance(
        data_type, (IntegralType, DecimalType, StringType, DateType, TimestampNTZType)
    ):
        return df
    bounds = (
        bounds or other_df.select(*alias_columns(key_bounds_aggregates(key))).first()
    )
    low, high = (F.lit(bounds[bound]).cast(data_type) for bound in ("low", "high"))
    return df.where(column(key).isNull() | column(key).between(low, high))


def prefix_join(
    df: DataFrame, text_column: str, prefixes: DataFrame, prefix_column: str
) -> DataFrame:
    """Join each row to every row of `prefixes` where `text_column` starts with `prefix_column`.

    To avoid a cross join, the text is truncated to each distinct prefix length and matched with an equi-join.
    The number of distinct lengths is bounded by the length of the longest prefix.
    """
    lengths = prefixes.select(F.length(column(prefix_column))).dropna().distinct()
    length_array = F.lit([length for (length,) in lengths.collect()]).cast("array<int>")
    candidates = df.withColumn("_cut", F.explode(length_array)).where(
        F.col("_cut") <= F.length(column(text_column))
    )
    return candidates.join(
        prefixes, F.left(column(text_column), F.col("_cut")) == column(prefix_column)
    ).drop("_cut")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
