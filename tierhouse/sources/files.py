"""Helpers for source file metadata: file paths and partition columns."""

from __future__ import annotations

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_FILE = "_source_file"
IS_FIRST_SPLIT = "_opens_file"


def file_path() -> Column:
    """Return the URI of the file each row was read from."""
    return F.col("_metadata.file_path")


def as_pattern(uri: str) -> str:
    """Decode a `file_path` URI and escape glob characters so that Spark's readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def read_lines(
    spark: SparkSession, paths: list[str], options: Mapping[str, str]
) -> DataFrame:
    """Read non-empty lines as `raw_line`. `IS_FIRST_SPLIT` flags each file's first split, which contains the header."""
    lines = spark.read.load(paths, "text", "raw_line string", **options).where(
        "raw_line != ''"
    )
    return lines.withColumns(
        {
            SOURCE_FILE: file_path(),
            IS_FIRST_SPLIT: F.expr("_metadata.file_block_start = 0"),
        }
    )


def partition_columns(lines: DataFrame) -> list[str]:
    """Return the partition columns of a `read_lines` result, derived from directories such as `day=2025-01-31`."""
    return [
        name
        for name in lines.columns
        if name not in ("raw_line", SOURCE_FILE, IS_FIRST_SPLIT)
    ]
