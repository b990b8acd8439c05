"""Streaming bronze ingestion. It tracks new files rather than a watermark, so late records are never dropped."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.control.sources import Source
from tierhouse.environment import Environment
from tierhouse.errors import SourceReadError
from tierhouse.functions.times import moment
from tierhouse.layers.bronze import LoadResult, add_lineage_columns
from tierhouse.sources.archive import match_files_to_sources, numbered_lines
from tierhouse.sources.files import SOURCE_FILE
from tierhouse.sources.reader import ARCHIVE_SCHEME, LINE_FORMATS, SourceReader
from tierhouse.streaming.followers import append_sink, deduplicating_sink
from tierhouse.streaming.intake import FileStream


def ingest_new_files(
    env: Environment,
    source: Source,
    reader: SourceReader | None = None,
    id_column: str | None = None,
) -> LoadResult:
    """Append a source's new files to its target table in one audited run.

    Files are read as in a batch load, so their schema may evolve unless `reader` declares one.
    If `id_column` is given, records whose ID is already in the table are dropped.
    """
    reader = reader or SourceReader(env.spark)
    with env.audit.run(source.source_id, "bronze") as run:
        resolved_source = reader.located(source)
        file_format = source.file_format.lower()
        if file_format == "delta" or resolved_source.source_path.startswith(
            ARCHIVE_SCHEME
        ):
            raise SourceReadError(
                f"Source {source.source_id} is a table, and only folders of files can be watched"
            )
        table = env.table(source.target_table)
        before = table.head()
        sink = deduplicating_sink(table, id_column) if id_column else append_sink(table)

        def read_files(files: list[str]) -> DataFrame:
            return add_lineage_columns(
                replace(reader, only_files=files).read(source, table.head().columns),
                source,
                env.clock(),
            )

        checkpoint_path = f"{table.path}/intake/{source.source_id.encode().hex()}"
        FileStream(
            env.spark, resolved_source.source_path, checkpoint_path, read_files
        ).run([sink])

        after = table.head()
        env.schemas.record(source, after.version, before.columns, after.columns)
        run.rows_processed = after.total_rows - before.total_rows
    return LoadResult(source.source_id, "success", run.rows_processed)


def raw_records(
    files_df: DataFrame, sources_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Return one row with lineage columns per record line in the archived files and matching CSV or JSON source."""
    text_sources_df = sources_df.where(F.col("file_format").isin(*LINE_FORMATS))
    matched_df = match_files_to_sources(
        files_df.select("file_path", "file_text"), text_sources_df
    )
    return numbered_lines(matched_df, F.col("has_header")).select(
        F.col("source_id").alias("_source_id"),
        F.col("file_path").alias(SOURCE_FILE),
        "line_no",
        "raw_line",
        F.col("load_type").alias("_load_type"),
        moment(loaded_at).alias("_ingested_at"),
    )
