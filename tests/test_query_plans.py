"""Physical plan properties required for jobs to scale to large, skewed data."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import get_data_dir, get_executed_plan, settings
from tierhouse import SourceReader
from tierhouse.control.sources import Source
from tierhouse.operators.dedup import get_latest_rows
from tierhouse.operators.joins import lookup
from tierhouse.operators.layout import repartition_by_range
from tierhouse.operators.merge import merge_range_partitioned, merge_rows
from tierhouse.operators.ordered import OrderedGroups, sum_before
from tierhouse.plans.quality.checks import validate_ledger
from tierhouse.settings import MIN_SLICE_ROWS
from tierhouse.tables.writes import find_new_records

ROW_COUNT = 24_000
# Lower Spark's thresholds so the test data is planned as a large dataset.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    MIN_SLICE_ROWS.key: 100,
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which half the rows have key 0."""
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(ROW_COUNT, numPartitions=8).selectExpr(
            "id", "if(id % 2 = 0, 0, id) AS key", "hash(id) AS value"
        )


def get_max_partition_fraction(df) -> float:
    return (
        max(count for _, count in df.groupBy(F.spark_partition_id()).count().collect())
        / ROW_COUNT
    )


def test_validation_suite_scans_table_once_and_prunes_columns(spark):
    plan = get_executed_plan(validate_ledger(spark, get_data_dir("sf0.001")))
    (columns,) = re.findall(r"FileScan parquet \[(.*?)]", plan)
    assert re.sub(r"#\w+", "", columns) == "journal_id,account_code,amount"


def test_watermark_filter_is_pushed_down_to_parquet_scan(spark, landing):
    path = f"{get_data_dir('sf0.001')}/ar_invoices.parquet"
    source = Source(
        **landing.config("invoices", "parquet", "invoice_date", source_path=path)
    )
    df = SourceReader(spark).read(source, after=datetime(2025, 7, 1, 10))
    assert "GreaterThan(invoice_date,2025-07-01)" in get_executed_plan(df)


def test_find_new_records_uses_broadcast_semi_join_for_small_batch(spark, table):
    table.append(spark.range(ROW_COUNT))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 2000}):
        plan = get_executed_plan(
            find_new_records(table, spark.range(5, 2 * ROW_COUNT, ROW_COUNT), "id")
        )
    assert re.search("BroadcastHashJoin.*LeftSemi", plan)


def test_deduplication_applies_partial_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(get_latest_rows(skewed, ["key"], "id")).split(
        "Exchange"
    )[-1]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_lookup_uses_skew_join_against_table_grouped_by_join_key(skewed):
    assert "skew=true" in get_executed_plan(
        lookup(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_merge_uses_skew_join_for_null_keys_on_both_sides(skewed):
    df = skewed.withColumn("key", F.nullifzero("key"))
    assert (
        get_executed_plan(
            merge_rows(df, df.withColumn("id", -F.col("id")), ["key"])
        ).count("skew=true")
        == 2
    )


def test_range_partitioned_merge_shuffles_once_and_distributes_null_keys(skewed):
    df = skewed.withColumn("key", F.nullifzero("key"))
    merged_df = merge_range_partitioned(df, df.where("id % 100 < 2"), ["key"])
    assert (
        get_executed_plan(merged_df).count("Exchange") == 1
        and get_max_partition_fraction(merged_df) < 0.3
    )


def test_range_partitioned_merge_splits_hot_key_across_partitions(skewed):
    assert (
        get_max_partition_fraction(
            merge_range_partitioned(skewed, skewed.where("id < 2"), ["key"])
        )
        < 0.3
    )


def test_ordered_window_splits_hot_key_across_partitions(skewed):
    groups = OrderedGroups.of(skewed, ["key"], ["id"])
    assert (
        get_max_partition_fraction(
            groups.scan(before=sum_before("value")).rows.where(
                "before IS NULL OR before != 1"
            )
        )
        < 0.3
    )


def test_repartition_by_range_splits_hot_key_across_partitions(skewed):
    assert get_max_partition_fraction(repartition_by_range(skewed, ["key"], 8)) < 0.3
