"""Per-source silver configuration, stored as metadata so that adding a silver table requires no code changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierhouse.control.journal import JOURNAL_SEQUENCE_COLUMN, JournaledTable
from tierhouse.operators.dedup import get_latest_rows
from tierhouse.operators.joins import union_all


class SilverConfigTable(JournaledTable):
    """Silver configuration, with one row per source.

    Columns map to the `SilverTable` fields of the same name. Data quality rules come from the control table.
    """

    schema = note_schema = (
        "source_id string, keys array<string>, sequence string, history_by string, recheck boolean"
    )

    def apply(self, stored_df: DataFrame, journal_df: DataFrame | None) -> DataFrame:
        if journal_df is None:
            return stored_df
        return get_latest_rows(
            union_all([stored_df, journal_df]), ["source_id"], JOURNAL_SEQUENCE_COLUMN
        ).drop(JOURNAL_SEQUENCE_COLUMN)

    def configure(
        self,
        source_id: str,
        keys: Sequence[str],
        sequence: str | None = None,
        history_by: str | None = None,
        recheck: bool = False,
    ) -> None:
        """Upsert a source's silver configuration."""
        if not keys or isinstance(keys, str):
            raise ValueError("A silver table needs a list of at least one key column")
        options = {"sequence": sequence, "history_by": history_by, "recheck": recheck}
        self.note({"source_id": source_id, "keys": list(keys), **options})
