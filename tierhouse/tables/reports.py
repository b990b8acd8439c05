"""Reports on a table's versions and file layout, to inform rollback and maintenance decisions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns, column, quoted
from tierhouse.operators.joins import union_all
from tierhouse.operators.ordered import OrderedGroups, sum_before
from tierhouse.session import run_in_parallel
from tierhouse.tables.versioned import VersionedTable


def diff_versions(
    table: VersionedTable, from_version: int, to_version: int
) -> DataFrame:
    """Return the rows that differ between two versions, with the `change` (added or removed) and number of `copies`.

    An update appears as one removed row and one added row. Folders shared by both versions are not read.
    Spark cannot compare maps and variants, so they are compared and returned as JSON strings.
    """
    new_df = table.read_unshared(to_version, from_version)
    old_df = table.read_unshared(from_version, to_version)
    signed_df = union_all(
        [new_df.withColumn("_sign", F.lit(1)), old_df.withColumn("_sign", F.lit(-1))]
    )
    json_columns = [
        name
        for name, data_type in signed_df.dtypes
        if re.search(r"\b(variant\b(?!:)|map<)", data_type)
    ]
    signed_df = signed_df.withColumns(
        {name: F.to_json(column(name)) for name in json_columns}
    )
    data_columns = list(map(quoted, signed_df.drop("_sign").columns))
    diff_df = (
        signed_df.groupBy(*data_columns)
        .agg(F.sum("_sign").alias("_gain"))
        .where("_gain != 0")
    )
    return diff_df.selectExpr(
        *data_columns,
        "if(_gain > 0, 'added', 'removed') AS change",
        "abs(_gain) AS copies",
    )


def retention_report(table: VersionedTable) -> DataFrame:
    """Return `committed_at`, `superseded_at`, `row_count` and `expired` for every version ever committed."""
    history_df = table.history(limit=None)
    successors_df = history_df.selectExpr(
        "version - 1 AS version", "committed_at AS superseded_at"
    )
    return history_df.join(successors_df, "version", "left").select(
        "version",
        "committed_at",
        "superseded_at",
        F.col("total_rows").alias("row_count"),
        (F.col("version") < table.readable_versions().start).alias("expired"),
    )


def measure_versions(table: VersionedTable, **measures: Column) -> DataFrame:
    """Compute aggregates for each readable version, to help find the one that introduced a problem."""
    return union_all(
        table.read(version).select(
            F.lit(version).cast("bigint").alias("version"),
            F.lit(table.version(version).operation).alias("operation"),
            *alias_columns(measures),
        )
        for version in table.readable_versions()
    )


def skipping_report(
    table: VersionedTable, columns: Sequence[str], version: int | None = None
) -> DataFrame:
    """Report, per column, how much data an equality filter must read after min/max file skipping.

    The mean is over all non-null rows, as if each were looked up once; `max_files_read` is the worst case.
    A `bytes_read_share` near 1 means that the layout allows almost no data skipping on the column.
    """
    snapshot = table.version(version)
    df = table.read(
        snapshot.version,
        _file=F.col("_metadata.file_path"),
        _bytes=F.col("_metadata.file_size"),
    )

    def measure_column(name: str) -> DataFrame:
        # Sweep line over the sorted values: each file's interval opens just before its min and closes just after its max.
        counts_df = (
            df.where(column(name).isNotNull())
            .groupBy("_file", "_bytes", column(name).alias("value"))
            .count()
        )
        bounds_df = counts_df.groupBy("_file", "_bytes").agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
        endpoints_df = bounds_df.selectExpr(
            "_file",
            "stack(2, low, 0, 1, _bytes, high, 2, -1, -_bytes) AS (value, turn, files, bytes)",
        )
        lookups_df = counts_df.groupBy("value").agg(
            F.lit(1).alias("turn"), F.sum("count").alias("weight")
        )
        sweep = OrderedGroups.of(
            union_all([endpoints_df, lookups_df]), [], ["value", "turn", "_file"]
        )
        sweep = sweep.scan(
            open_files=sum_before("files"), open_bytes=sum_before("bytes")
        )
        return sweep.rows.where("turn = 1").select(
            F.lit(name).alias("column_name"),
            F.expr(
                "try_divide(sum(double(open_files) * weight), sum(weight)) AS mean_files_read"
            ),
            F.expr("max(open_files) AS max_files_read"),
            F.expr(
                "try_divide(sum(double(open_bytes) * weight), sum(weight)) AS mean_bytes_read"
            ),
        )

    metrics_df = union_all(run_in_parallel(table.spark, measure_column, columns))
    return metrics_df.select(
        "column_name",
        F.lit(snapshot.file_count).cast("bigint").alias("file_count"),
        F.lit(snapshot.size).cast("bigint").alias("total_bytes"),
        *map(quoted, metrics_df.columns[1:]),
        F.try_divide("mean_bytes_read", F.lit(snapshot.size)).alias("bytes_read_share"),
    )
