"""Read small text files stored in an archive table with columns file_path, landed_at and file_text.

Listing and opening millions of small files is slow, so landing zones are often compacted into such a table. The
contents are read directly from the table, without extracting the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.delimited import resolve_delimiter, split_lines
from tierhouse.operators.joins import prefix_join
from tierhouse.operators.layout import repartition_if_small


def files_under(files: DataFrame, path_prefix: str) -> DataFrame:
    return files.where(F.col("file_path").startswith(path_prefix))


def match_files_to_sources(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each file to every source with a matching path prefix, adding the source's `separator` and `has_header`."""
    source_configs = sources.select(
        "source_id",
        "source_path",
        "file_format",
        "load_type",
        resolve_delimiter("delimiter").alias("separator"),
        F.expr("file_format = 'csv' AND coalesce(header, true) AS has_header"),
    )
    return prefix_join(files, "file_path", source_configs, "source_path")


def numbered_lines(files: DataFrame, skip_header: Column | bool = False) -> DataFrame:
    """Explode files into one `raw_line` row per non-empty line.

    `line_no` also counts empty lines. `skip_header` drops the first non-empty line of each file.
    """
    leading_newlines = F.regexp_extract("file_text", r"\A(?:\r?\n)*+", 0)
    header_index = F.when(
        F.lit(skip_header), F.length(F.replace(leading_newlines, F.lit("\r")))
    ).otherwise(-1)
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    return (
        repartition_if_small(files)
        .withColumn("_header_place", header_index)
        .select(
            *passthrough_cols,
            "_header_place",
            F.posexplode(split_lines("file_text")).alias("_place", "raw_line"),
        )
        .where("raw_line != '' AND _place > _header_place")
        .selectExpr(*passthrough_cols, "_place + 1 AS line_no", "raw_line")
    )
