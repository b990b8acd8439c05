"""DataFrame transformations that compute the result of an upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import all_not_null, quoted, resolve_column_names
from tierhouse.operators.joins import distinct_keys, lookup, union_all, anti_join
from tierhouse.operators.layout import repartition_by_range
from tierhouse.operators.skew import hot_key_condition
from tierhouse.session import shuffle_partitions

OUTCOME = "_outcome"


def validate_merge(
    batch: DataFrame, keys: Sequence[str], update_columns: Sequence[str] | None
) -> None:
    """Raise ValueError if `keys` is empty or the batch is missing a key or update column."""
    if not keys:
        raise ValueError("A merge needs at least one key column")
    required_columns = resolve_column_names(
        batch.columns, [*keys, *(update_columns or ())]
    )
    if missing_columns := [
        name for name in required_columns if name not in batch.columns
    ]:
        raise ValueError(f"The batch has no column {', '.join(missing_columns)}")


def merge_rows(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert `batch` into `target` and record each row's merge outcome in the `OUTCOME` column.

    Matched target rows take `update_columns` (default: all batch columns) from the batch, including null values.
    Unmatched batch rows are inserted with all their columns. Null keys never match. The outcome is `kept`,
    `updated`, `inserted`, or `conflict` when multiple batch rows match the same target row.

    Unlike a single full outer join, separate joins let Spark broadcast a small batch, so that only the target's
    keys are shuffled, and split skewed partitions caused by hot or null keys when the batch is large.
    """
    columns_to_update = _resolve_update_columns(batch, keys, update_columns)
    target = target.unionByName(batch.limit(0), allowMissingColumns=True)

    updates = batch.where(all_not_null(keys)).groupBy(*map(quoted, keys))
    updates = updates.agg(
        F.expr("count(1) AS _offers"),
        *(
            F.expr(f"first({quoted(name)}) AS _new_{i}")
            for i, name in enumerate(columns_to_update)
        ),
    )
    update_exprs = {
        name: F.expr(f"if(_offers IS NULL, {quoted(name)}, _new_{i})")
        for i, name in enumerate(columns_to_update)
    }
    outcome = F.expr(
        "CASE WHEN _offers IS NULL THEN 'kept' WHEN _offers = 1 THEN 'updated' ELSE 'conflict' END"
    )
    existing_df = lookup(target, updates, keys).withColumns(
        {**update_exprs, OUTCOME: outcome}
    )
    inserted_df = anti_join(batch, target, keys).withColumn(OUTCOME, F.lit("inserted"))
    return existing_df.select(*map(quoted, target.columns), OUTCOME).unionByName(
        inserted_df, allowMissingColumns=True
    )


def merge_range_partitioned(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    num_partitions: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Return the same rows as `merge_rows`, range-partitioned by key.

    The range shuffle co-locates each key's rows from both inputs, so no join is needed. If there is a hot key, this
    falls back to the join-based merge to handle the skew, then repartitions. Pass the combined `row_count` of both
    inputs to avoid counting them.
    """
    columns_to_update = _resolve_update_columns(batch, keys, update_columns)
    num_partitions = num_partitions or shuffle_partitions(batch.sparkSession)
    combined_df = union_all(
        [target.withColumn("_new", F.lit(False)), batch.withColumn("_new", F.lit(True))]
    )
    if (
        hot_key_condition(combined_df.where(all_not_null(keys)), keys, row_count)
        is not None
    ):
        return repartition_by_range(
            merge_rows(target, batch, keys, update_columns), keys, num_partitions
        )

    # Salt null keys with their input side and partition ID so that they neither match nor cause skew.
    null_key_salt = F.when(
        ~all_not_null(keys), F.struct("_new", F.spark_partition_id())
    )
    partition_columns = [*map(quoted, keys), "_apart"]
    window_aggs = {
        "_offers": F.count_if("_new"),
        "_unmatched": F.bool_and("_new"),
        "_offer": F.first(
            F.when(F.col("_new"), F.struct(*map(quoted, columns_to_update))),
            ignorenulls=True,
        ),
    }
    update_exprs = {
        name: F.expr(f"if(_new OR _offers = 0, {quoted(name)}, _offer.{quoted(name)})")
        for name in columns_to_update
    }
    outcome = F.expr(
        "if(_new, 'inserted', CASE _offers WHEN 0 THEN 'kept' WHEN 1 THEN 'updated' ELSE 'conflict' END)"
    )
    return (
        combined_df.withColumn("_apart", null_key_salt)
        .repartitionByRange(num_partitions, *partition_columns)
        .withColumns(
            {
                name: agg.over(Window.partitionBy(*partition_columns))
                for name, agg in window_aggs.items()
            }
        )
        .where("NOT _new OR _unmatched")
        .withColumns({**update_exprs, OUTCOME: outcome})
        .drop("_new", "_apart", *window_aggs)
    )


def find_merge_conflicts(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the duplicate and null keys in `batch`, with the `effect` each would have on an upsert.

    A duplicate key is labelled `merge_fails` if it exists in the target and `inserts_duplicates` otherwise.
    A null key is labelled `never_matches`.
    """
    key_stats_df = batch.groupBy(*map(quoted, keys)).agg(
        F.count("*").alias("batch_rows"),
        F.countDistinct(quoted(sequence_column)).alias("record_count"),
        F.max(quoted(sequence_column)).alias(f"newest_{sequence_column}"),
    )
    conflicts_df = key_stats_df.where((F.col("batch_rows") > 1) | ~all_not_null(keys))
    target_keys_df = distinct_keys(target, keys).withColumn("_stored", F.lit(True))
    effect = F.when(~all_not_null(keys), "never_matches").when(
        F.col("_stored"), "merge_fails"
    )
    classified_df = conflicts_df.join(target_keys_df, list(keys), "left").withColumn(
        "effect", effect.otherwise("inserts_duplicates")
    )
    return classified_df.drop("_stored")


def _resolve_update_columns(
    batch: DataFrame, keys: Sequence[str], update_columns: Sequence[str] | None
) -> list[str]:
    validate_merge(batch, keys, update_columns)
    keys = resolve_column_names(batch.columns, keys)
    return [
        name
        for name in resolve_column_names(batch.columns, update_columns or batch.columns)
        if name not in keys
    ]
