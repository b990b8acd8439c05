"""Metadata tables for data quality check results and bronze schema changes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.control.journal import JournaledTable
from tierhouse.control.runs import ActiveRun
from tierhouse.control.sources import Source


class CheckResultsTable(JournaledTable):
    """Data quality results, with one row per run and check."""

    schema = note_schema = """
        run_id string, source_id string, checked_at timestamp_ntz, check_name string, observed bigint,
        passed boolean, detail string
    """

    def record(self, run: ActiveRun, results: Iterable[Mapping[str, Any]]) -> None:
        run_metadata = {
            "run_id": run.run_id,
            "source_id": run.source_id,
            "checked_at": self.clock(),
        }
        records = [{**run_metadata, **result} for result in results]
        if records:
            self.note(*records)


class SchemaChangeLog(JournaledTable):
    """Schema evolution log, with one row each time a load adds a bronze column or widens its type."""

    schema = note_schema = """
        source_id string, target_table string, version bigint, ordinal int, column_name string, data_type string,
        previous_type string
    """

    def record(
        self,
        source: Source,
        version: int,
        old_schema: StructType,
        new_schema: StructType,
    ) -> None:
        previous_types = {
            field.name: field.dataType.simpleString() for field in old_schema
        }
        records = [
            {
                "source_id": source.source_id,
                "target_table": source.target_table,
                "version": version,
                "ordinal": ordinal,
                "column_name": field.name,
                "data_type": field.dataType.simpleString(),
                "previous_type": previous_types.get(field.name),
            }
            for ordinal, field in enumerate(new_schema, 1)
            if previous_types.get(field.name) != field.dataType.simpleString()
        ]
        if records:
            self.note(*records)

    def current(self) -> DataFrame:
        """Return each bronze column's current data type and the table version that introduced the column."""
        return (
            self.read()
            .groupBy("target_table", "ordinal", "column_name")
            .agg(
                F.max_by("data_type", "version").alias("data_type"),
                F.min("version").alias("first_version"),
            )
        )
