"""Watermark column handling for incremental sources, for date, timestamp and string columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, TimestampNTZType, TimestampType

from tierhouse.control.sources import Source
from tierhouse.errors import SourceReadError
from tierhouse.functions.columns import column
from tierhouse.functions.text import is_full_match
from tierhouse.functions.times import moment, to_utc_ntz


def event_time(df: DataFrame, source: Source) -> Column:
    """Return the watermark column as a UTC timestamp. Dates map to midnight, and non-ISO strings to null."""
    field = _watermark_field(df, source)
    value = column(field.name)
    if isinstance(field.dataType, (DateType, TimestampNTZType)):
        return value.cast("timestamp_ntz")
    if isinstance(field.dataType, TimestampType):
        return to_utc_ntz(value)
    text = value.cast("string")
    is_naive = is_full_match(text, r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9:.]+)?")
    has_offset = is_full_match(text, r"[0-9-]{10}[ T][0-9:.]+(?:Z|[+-][0-9:]+)")
    return F.when(is_naive, text.try_cast("timestamp_ntz")).when(
        has_offset, to_utc_ntz(text.try_cast("timestamp"))
    )


def filter_after_watermark(
    df: DataFrame, source: Source, watermark: datetime
) -> DataFrame:
    """Return the rows whose `event_time` is strictly after `watermark`.

    The comparison uses the column's native type to allow predicate pushdown.
    """
    field = _watermark_field(df, source)
    if isinstance(field.dataType, DateType):
        return df.where(column(field.name) > F.lit(watermark.date()))
    if isinstance(field.dataType, TimestampType):
        return df.where(
            column(field.name) > F.lit(f"{watermark.isoformat()}Z").cast("timestamp")
        )
    return df.where(event_time(df, source) > moment(watermark))


def missing_watermark_error(source: Source) -> SourceReadError:
    return SourceReadError(
        f"Source {source.source_id} lacks its watermark column {source.watermark_column}"
    )


def _watermark_field(df: DataFrame, source: Source) -> StructField:
    for field in df.schema:
        if field.name.lower() == source.watermark_column.lower():
            return field
    raise missing_watermark_error(source)
