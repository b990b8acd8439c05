"""Test helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.plans.feeds import FEEDS

_DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@cache
def feeds_in_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in FEEDS:
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


@dataclass(frozen=True)
class LandingZone:
    """A landing zone with one directory per source."""

    folder: Path

    def put(self, path: str, *lines: str) -> None:
        file = self.folder / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes("".join(f"{line}\n" for line in lines).encode())

    def config(
        self,
        source_id: str,
        file_format: str = "csv",
        watermark_column: str | None = None,
        **overrides,
    ) -> dict:
        """Build the registration config for the source in the directory named `source_id`."""
        return {
            "source_id": source_id,
            "source_path": str(self.folder / source_id),
            "file_format": file_format,
            "target_table": f"bronze.{source_id}",
            "load_type": "incremental" if watermark_column else "full",
            "watermark_column": watermark_column,
            **overrides,
        }


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a small DataFrame via Arrow so that no Python workers are needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(2)


def write_feeds(output_dir: Path, **feeds: list[dict]) -> str:
    """Write each feed's records to Parquet and return the directory. Missing values are written as null."""
    for name, records in feeds.items():
        schema = to_arrow_schema(StructType.fromDDL(FEEDS[name]))
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_nan, _rows(side))) for side in (actual, expected)
    )
    unexpected, missing = (
        sorted(diff.elements(), key=_order)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    rows_match = len(unexpected) == len(missing) and all(
        map(_rows_approx_equal, unexpected, missing)
    )
    assert (
        rows_match
    ), f"{len(unexpected)} unexpected rows: {unexpected[:4]}\n{len(missing)} missing rows: {missing[:4]}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, column types and rows as the DuckDB query result."""
    expected = feeds_in_duckdb(data_dir).cursor().execute(sql)
    expected_types = [
        (name, str(data_type).lower()) for name, data_type, *_ in expected.description
    ]
    assert actual_df.dtypes == [
        (name, _DUCKDB_TYPES.get(data_type, data_type))
        for name, data_type in expected_types
    ]
    assert_rows_equal(actual_df, expected.fetchall())


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return sorted(
        (value for (value,) in df.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def _rows(rows: DataFrame | Iterable[tuple]) -> Iterable[tuple]:
    return rows.collect() if isinstance(rows, DataFrame) else rows


def _normalize_nan(value):
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_nan, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _order(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
