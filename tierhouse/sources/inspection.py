"""Reports on an archived landing zone. Each report covers any number of sources in a single query plan.

`files` has columns file_path, landed_at and file_text; `sources` has one control row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import with_column_evaluated_once
from tierhouse.functions.delimited import (
    count_fields,
    get_first_nonempty_line,
    split_fields,
    split_lines,
)
from tierhouse.functions.inference import infer_type_mask, get_narrowest_type
from tierhouse.functions.jsontext import is_json_object
from tierhouse.operators.joins import lookup, prefix_join
from tierhouse.operators.ordered import OrderedGroups, last_before
from tierhouse.scratch import save
from tierhouse.sources.archive import match_files_to_sources, numbered_lines


def manifest(files: DataFrame, sources: DataFrame) -> DataFrame:
    """List each file with its matching source, its size, and any earlier file it duplicates in the same directory.

    Files are compared by SHA-256, so their contents are read once and never shuffled.
    """
    file_stats = files.select(
        "file_path",
        "landed_at",
        F.octet_length("file_text").cast("bigint").alias("size_bytes"),
        F.size(_non_empty_lines()).cast("bigint").alias("line_count"),
        F.regexp_extract("file_path", "(?s).*/", 0).alias("folder"),
        F.sha2("file_text", 256).alias("digest"),
    )
    file_stats = save(file_stats).rows
    source_paths = sources.select("source_id", "source_path", "is_active")
    owners = (
        prefix_join(
            file_stats.select("file_path"), "file_path", source_paths, "source_path"
        )
        .groupBy("file_path")
        .agg(F.expr("min(struct(-length(source_path), source_id, is_active)) AS owner"))
    )
    duplicate_groups = (
        file_stats.groupBy("folder", "digest")
        .agg(
            F.expr("min(struct(landed_at, file_path)).file_path AS original"),
            F.expr("count(1) AS copies"),
        )
        .where("copies > 1")
    )
    return lookup(
        lookup(file_stats, duplicate_groups, ["folder", "digest"]),
        owners,
        ["file_path"],
    ).selectExpr(
        "file_path",
        "landed_at",
        "owner.source_id",
        "CASE WHEN owner IS NULL THEN 'unregistered' WHEN owner.is_active THEN 'active' ELSE 'inactive' END"
        " AS source_state",
        "size_bytes",
        "line_count",
        "nullif(original, file_path) AS duplicate_of",
    )


def malformed_lines(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Return malformed CSV and JSON lines with a reason: invalid_json, too_few_fields or too_many_fields.

    The expected CSV field count is that of the header or, for a headerless file, the most common count in the file.
    It is computed before the file is exploded into lines, which avoids a groupBy.
    """
    separator = F.col("separator")
    is_headerless = F.expr("file_format = 'csv' AND NOT has_header")
    modal_width_sql = "array_min(transform(array_distinct(widths), w -> struct(size(array_remove(widths, w)), w AS w))).w"
    files_with_width = (
        match_files_to_sources(files, sources.where("file_format IN ('csv', 'json')"))
        .withColumn(
            "widths",
            F.when(
                is_headerless,
                F.transform(
                    _non_empty_lines(), lambda line: count_fields(line, separator)
                ),
            ),
        )
        .withColumn(
            "width",
            F.when(
                F.col("has_header"),
                count_fields(get_first_nonempty_line("file_text"), separator),
            ).otherwise(F.expr(modal_width_sql)),
        )
    )
    width_diff_sign = F.sign(
        count_fields(F.col("raw_line"), separator) - F.col("width")
    ).cast("int")
    csv_reason = F.get(
        F.array(F.lit("too_few_fields"), F.lit(None), F.lit("too_many_fields")),
        width_diff_sign + 1,
    )
    reason = F.when(F.col("file_format") == "csv", csv_reason).when(
        ~is_json_object("raw_line"), "invalid_json"
    )
    return (
        with_column_evaluated_once(
            numbered_lines(files_with_width.drop("widths")), "reason", reason
        )
        .where("reason IS NOT NULL")
        .select("source_id", "file_path", "line_no", "reason", "raw_line")
    )


def inferred_columns(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each CSV source, and report where the column first appeared.

    A file's first line determines its columns, whether or not it is a header. Extra fields on other lines are ignored.
    """
    csv_files = _with_headers(files, sources.where("file_format = 'csv'"))
    fields = split_fields(F.col("raw_line"), F.col("separator")).alias("value")
    records = numbered_lines(csv_files, F.col("has_header"))
    values = records.select(
        "source_id", F.inline(F.arrays_zip(F.col("names").alias("column_name"), fields))
    )
    type_masks = values.groupBy("source_id", "column_name").agg(
        F.bit_and(infer_type_mask(F.col("value"), plain_only=True)).alias("mask")
    )
    positions = csv_files.select(
        "source_id",
        "landed_at",
        "file_path",
        F.posexplode("names").alias("place", "column_name"),
    )
    return (
        type_masks.unionByName(positions, allowMissingColumns=True)
        .where("column_name IS NOT NULL")
        .groupBy("source_id", "column_name")
        .agg(
            F.expr("bit_and(mask) AS mask"),
            F.expr(
                "min(struct(landed_at, file_path, place)) FILTER (WHERE place IS NOT NULL) AS debut"
            ),
        )
        .select(
            "source_id",
            "column_name",
            get_narrowest_type(F.col("mask")).alias("inferred_type"),
            F.expr("debut.file_path AS first_file"),
            F.expr("debut.place + 1 AS ordinal"),
        )
    )


def header_drift(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Report header columns added, removed or moved since the previous file from the same source."""
    csv_files = _with_headers(
        files, sources.where("file_format = 'csv' AND coalesce(header, true)")
    )
    headers = csv_files.where("names IS NOT NULL").select(
        "source_id", "landed_at", "file_path", "names"
    )
    return (
        OrderedGroups.of(headers, ["source_id"], ["landed_at", "file_path"])
        .scan(previous=last_before(F.struct("file_path", "names")))
        .rows.where("previous.names != names")
        .withColumn(
            "column_name",
            F.explode(F.array_compact(F.array_union("previous.names", "names"))),
        )
        .withColumn(
            "old_position",
            F.expr("int(nullif(array_position(previous.names, column_name), 0))"),
        )
        .withColumn(
            "new_position", F.expr("int(nullif(array_position(names, column_name), 0))")
        )
        .where("NOT old_position <=> new_position")
        .selectExpr(
            "source_id",
            "file_path",
            "column_name",
            "CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed' ELSE 'moved' END"
            " AS change_type",
            "old_position",
            "new_position",
            "previous.file_path AS previous_file",
        )
    )


def _non_empty_lines() -> Column:
    return F.array_remove(split_lines("file_text"), "")


def _with_headers(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Match files to sources and add their column `names`. Duplicate names are null after their first occurrence."""
    fields = split_fields(get_first_nonempty_line("file_text"), F.col("separator"))
    unique_names_sql = """
        transform(names, (name, place) ->
            CASE WHEN NOT has_header THEN '_c' || place WHEN array_position(names, name) = place + 1 THEN name END)
    """
    return (
        match_files_to_sources(files, sources)
        .withColumn("names", fields)
        .withColumn("names", F.expr(unique_names_sql))
    )
