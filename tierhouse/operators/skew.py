"""Detection of hot keys, which have too many rows for one task and need separate skew handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import quoted
from tierhouse.session import shuffle_partitions
from tierhouse.settings import MIN_SLICE_ROWS

# Expected sample count for a key at the hot-key threshold. A key twice that size is almost certain to be detected.
_SAMPLES_AT_LIMIT = 50


def hot_key_condition(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if there are no hot keys.

    A key is hot if it would fill about half a shuffle partition or more, so there are at most about twice as many
    hot keys as partitions. Detection uses a sample, which affects only the execution strategy, never the result.
    This scans the key columns, so `df` should be cheap to compute.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    threshold = max(
        row_count // (2 * shuffle_partitions(spark)), MIN_SLICE_ROWS.of(spark)
    )
    if row_count <= threshold:
        return None
    fraction = min(_SAMPLES_AT_LIMIT / threshold, 1.0)
    key_hash = F.xxhash64(*map(quoted, keys))
    hot_keys_df = (
        df.sample(fraction, seed=0)
        .groupBy(key_hash)
        .count()
        .where(F.col("count") > threshold * fraction)
    )
    hot_key_hashes = [value for value, _ in hot_keys_df.collect()]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None
