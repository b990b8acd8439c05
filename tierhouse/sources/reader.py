"""Read a source into a DataFrame using the configuration in its control row."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.control.sources import Source
from tierhouse.errors import SourceReadError
from tierhouse.functions.columns import with_column_evaluated_once
from tierhouse.scratch import save
from tierhouse.sources.archive import files_under, numbered_lines
from tierhouse.sources.delimited import (
    parse_archived_csv,
    read_csv_with_shared_header,
    read_csv_files,
)
from tierhouse.sources.files import SOURCE_FILE, as_pattern, file_path, read_lines
from tierhouse.sources.json_lines import CORRUPT_RECORD, parse_json_lines
from tierhouse.sources.text_types import with_inferred_types
from tierhouse.sources.watermark import missing_watermark_error, filter_after_watermark
from tierhouse.storage import input_file_count, storage_of
from tierhouse.tables.versioned import VersionedTable

logger = logging.getLogger(__name__)

ARCHIVE_SCHEME = "archive:"
LINE_FORMATS = ("csv", "json")
TEXT_FORMATS = (*LINE_FORMATS, "xml")

XML_OPTIONS = {"rowTag": "ROW", "ignoreSurroundingSpaces": "false"}


@dataclass(frozen=True)
class SourceReader:
    """Reads sources using their configured format, path, delimiter and header, and adds a `SOURCE_FILE` column.

    Any Spark-readable format is supported. The delta format refers to a `VersionedTable`, which is read at its latest
    committed snapshot. A source_path prefixed with `archive:` refers to files in the `archive` table; any other path
    is passed to Spark. `locate` can override the registered paths, so that one control table can serve multiple
    storage accounts.

    The schema of a text source is inferred on every load unless `schemas` declares one for its source ID. A declared
    schema needs only one pass and preserves types such as decimals, but a mismatched CSV header then fails the load.
    With `infer_once`, CSV and XML columns keep the types from their first load, so later loads skip the inference
    pass. `csv_options` are passed to Spark's reader for every CSV source, and `options` holds reader options by source
    ID, such as rowTag for XML. Enable multiLine only where needed, because it makes files unsplittable.

    Directories such as `day=2025-01-31` become partition columns. If one is the watermark column, older partitions
    are pruned. `only_files` restricts the read to the given `SOURCE_FILE` values.
    """

    spark: SparkSession
    archive: DataFrame | None = None
    schemas: Mapping[str, str] = field(default_factory=dict)
    csv_options: Mapping[str, str] = field(default_factory=dict)
    options: dict[str, dict[str, str]] = field(default_factory=dict)
    locate: Callable[[Source], str] | None = None
    infer_once: bool = False
    only_files: Sequence[str] = ()

    def located(self, source: Source) -> Source:
        return (
            replace(source, source_path=self.locate(source)) if self.locate else source
        )

    def read(
        self,
        source: Source,
        known: StructType | None = None,
        after: datetime | None = None,
    ) -> DataFrame:
        """Read the source. If `after` is given, return only records whose watermark column is strictly later.

        `known` is the target table's schema, which guides inference. Older records do not affect inference: the first
        pass materializes the new records, and subsequent passes read only those.
        """
        prune_partitions = bool(after) and self.has_watermark_folders(source)
        source, file_format, known = (
            self.located(source),
            source.file_format.lower(),
            known or StructType(),
        )
        with readable(source):
            if source.source_path.startswith(ARCHIVE_SCHEME):
                return self._archived(source, file_format, known, after)
            if file_format in TEXT_FORMATS and not self.declared_schema(source):
                return self._inferred(
                    source, file_format, known, after, prune_partitions
                )
            df = (
                self._versioned(source)
                if file_format == "delta"
                else self._scanned(source, file_format)
            )
        return filter_after_watermark(df, source, after) if after else df

    def has_watermark_folders(self, source: Source) -> bool:
        """Return whether the source is partitioned by its watermark column."""
        directory = self.located(source).source_path.rstrip("/")
        while (
            source.is_incremental
            and not directory.startswith(ARCHIVE_SCHEME)
            and self._is_partitioned(directory)
        ):
            partition_dir = next(
                (
                    name
                    for name in storage_of(self.spark).folders_in(directory)
                    if "=" in name
                ),
                "=",
            )
            if (
                partition_dir.partition("=")[0].lower()
                == source.watermark_column.lower()
            ):
                return True
            directory += f"/{partition_dir}"
        return False

    def declared_schema(self, source: Source) -> str | None:
        """Return the source's declared schema, if any, adding a corrupt record column for text formats."""
        schema = self.schemas.get(source.source_id)
        is_text = source.file_format.lower() in TEXT_FORMATS
        return f"{schema}, {CORRUPT_RECORD} string" if schema and is_text else schema

    def _options_of(self, source: Source, file_format: str) -> dict[str, str]:
        dialect = {
            "sep": source.separator,
            "header": str(source.has_header).lower(),
            **self.csv_options,
        }
        defaults = {"csv": dialect, "xml": {**XML_OPTIONS, "inferSchema": "false"}}.get(
            file_format, {"mergeSchema": "true"}
        )
        return {
            **self._listing(source),
            **defaults,
            **self.options.get(source.source_id, {}),
        }

    def _paths(self, source: Source) -> list[str]:
        return list(map(as_pattern, self.only_files)) or [source.source_path]

    def _is_partitioned(self, directory: str) -> bool:
        """Return whether the directory contains only `key=value` partitions, ignoring hidden entries.

        Mixed layouts count as unpartitioned because Spark's partition discovery would skip the other files.
        """
        partition_count = storage_of(self.spark).count_matching(f"{directory}/[^._]*=*")
        return partition_count > 0 and partition_count == storage_of(
            self.spark
        ).count_matching(f"{directory}/[^._]*")

    def _listing(self, source: Source) -> dict[str, str]:
        if not self._is_partitioned(base_path := source.source_path.rstrip("/")):
            return {"recursiveFileLookup": "true"}
        return {"basePath": base_path} if self.only_files else {}

    def _archived(
        self,
        source: Source,
        file_format: str,
        known: StructType,
        after: datetime | None,
    ) -> DataFrame:
        if self.archive is None:
            raise SourceReadError(
                f"{source.source_path} needs an archive table, and none was given"
            )
        files = files_under(
            self.archive, source.source_path.removeprefix(ARCHIVE_SCHEME)
        )
        if file_format not in LINE_FORMATS or files.isEmpty():
            raise _no_files_error(source)
        if file_format == "csv":
            raw_df = parse_archived_csv(files, source.separator, source.has_header)
            return with_inferred_types(
                _filter_text_after_watermark(raw_df, source, after),
                known,
                self.infer_once,
            )
        lines = numbered_lines(files).select(
            "raw_line", F.col("file_path").alias(SOURCE_FILE)
        )
        return _parse_json_after_watermark(lines, source, known, after)

    def _versioned(self, source: Source) -> DataFrame:
        table = VersionedTable(self.spark, source.source_path)
        if table.exists():
            return table.read(**{SOURCE_FILE: file_path()})
        if table.storage.exists(f"{table.path}/_delta_log"):
            # A native Delta Lake table, which requires the Delta Lake library on the cluster.
            return (
                self.spark.read.format("delta")
                .load(table.path)
                .withColumn(SOURCE_FILE, file_path())
            )
        raise _no_files_error(source)

    def _scanned(self, source: Source, file_format: str) -> DataFrame:
        options = {"enforceSchema": "false", **self._options_of(source, file_format)}
        df = self.spark.read.load(
            self._paths(source),
            source.file_format,
            self.declared_schema(source),
            **options,
        )
        return _with_source_file(df, source).withColumn(SOURCE_FILE, file_path())

    def _inferred(
        self,
        source: Source,
        file_format: str,
        known: StructType,
        after: datetime | None,
        prune_partitions: bool,
    ) -> DataFrame:
        def filter_partitions(df: DataFrame) -> DataFrame:
            return filter_after_watermark(df, source, after) if prune_partitions else df

        def filter_and_cast(raw_df: DataFrame) -> DataFrame:
            return with_inferred_types(
                _filter_text_after_watermark(
                    filter_partitions(raw_df), source, row_watermark
                ),
                known,
                self.infer_once,
            )

        paths = self._paths(source)
        options = self._options_of(source, file_format)
        row_watermark = None if prune_partitions else after
        if file_format == "xml":
            return filter_and_cast(self._scanned(source, file_format))
        lines = filter_partitions(
            _with_source_file(
                read_lines(self.spark, paths, self._listing(source)), source
            )
        )
        if file_format == "json":
            return _parse_json_after_watermark(lines, source, known, row_watermark)
        if row_watermark and source.has_header:
            try:
                return filter_and_cast(
                    read_csv_with_shared_header(self.spark, paths, options)
                )
            except (SourceReadError, PySparkException, Py4JJavaError):
                logger.info(
                    "The files of %s have no common header, so each is read by its own",
                    source.source_id,
                )
        return filter_and_cast(read_csv_files(lines, paths, options))


@contextmanager
def readable(source: Source) -> Iterator[None]:
    """Translate Spark errors for missing files or unknown formats into `SourceReadError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        condition = (
            error.getCondition() if isinstance(error, AnalysisException) else None
        )
        if condition in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise _no_files_error(source) from error
        if "[DATA_SOURCE_NOT_FOUND]" in str(
            error
        ) or "Failed to find data source" in str(error):
            raise SourceReadError(
                f"Unknown file format '{source.file_format}'"
            ) from error
        raise


def _filter_text_after_watermark(
    raw_df: DataFrame, source: Source, after: datetime | None
) -> DataFrame:
    return save(filter_after_watermark(raw_df, source, after)).rows if after else raw_df


def _parse_json_after_watermark(
    lines: DataFrame, source: Source, known: StructType, after: datetime | None
) -> DataFrame:
    if not after:
        return parse_json_lines(lines, known)
    watermark_key = source.watermark_column.lower()
    observation = Observation()
    entries = F.map_entries(F.from_json("raw_line", "map<string,string>"))
    timestamped_lines = with_column_evaluated_once(
        lines,
        "_times",
        F.filter(entries, lambda entry: F.lower(entry["key"]) == watermark_key)[
            "value"
        ],
    )
    timestamped_lines = timestamped_lines.observe(
        observation, F.expr("bool_or(size(_times) > 0) AS any")
    ).withColumn("_time", F.array_max("_times"))
    new_lines = save(
        filter_after_watermark(
            timestamped_lines, replace(source, watermark_column="_time"), after
        ).drop("_times", "_time")
    )
    if not observation.get["any"]:
        raise missing_watermark_error(source)
    df = parse_json_lines(new_lines.rows, known).where(F.isnull(CORRUPT_RECORD))
    return (
        df
        if watermark_key in map(str.lower, df.columns)
        else df.withColumn(source.watermark_column, F.lit(None))
    )


def _with_source_file(df: DataFrame, source: Source) -> DataFrame:
    if not input_file_count(df):
        raise _no_files_error(source)
    return df


def _no_files_error(source: Source) -> SourceReadError:
    return SourceReadError(f"No {source.file_format} files under {source.source_path}")
