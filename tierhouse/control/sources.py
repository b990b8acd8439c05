"""The control table: one configuration row per source, so onboarding a source requires no code changes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.control.journal import JOURNAL_SEQUENCE_COLUMN, JournaledTable
from tierhouse.errors import IncompleteRegistration, UnknownSource
from tierhouse.operators.joins import union_all

REQUIRED_FIELDS = (
    "source_id",
    "source_path",
    "file_format",
    "target_table",
    "load_type",
)
OPTIONAL_FIELDS = ("delimiter", "header", "watermark_column", "dq_rules", "is_active")
MISSING_FIELD_PREFIX = "Missing required field: "


@dataclass(frozen=True, kw_only=True)
class Source:
    """A row of the control table."""

    source_id: str
    source_path: str
    file_format: str
    delimiter: str | None = None
    header: bool | None = True
    target_table: str
    load_type: str
    watermark_column: str | None = None
    last_loaded_at: datetime | None = None
    dq_rules: str | None = None
    is_active: bool | None = True
    created_at: datetime | None = None
    updated_at: datetime | None = None

    @property
    def separator(self) -> str:
        """The unescaped delimiter. As in Spark's CSV reader, a backslash followed by t means a tab."""
        return (self.delimiter or ",").replace(r"\t", "\t")

    @property
    def has_header(self) -> bool:
        return self.header is not False

    @property
    def is_incremental(self) -> bool:
        return self.load_type == "incremental" and bool(self.watermark_column)


CONTROL_COLUMNS = tuple(field.name for field in fields(Source))


def get_latest_registrations(registrations_df: DataFrame) -> DataFrame:
    """Return the latest row per source by created_at. Nulls count as oldest, and ties are broken deterministically."""
    return (
        registrations_df.groupBy("source_id")
        .agg(_newest("true", "created_at"))
        .selectExpr(*_build_select_exprs("newest"))
    )


def validate_registrations(calls_df: DataFrame) -> DataFrame:
    """Convert register calls to control rows with defaults applied, plus call_id and error_message (null if valid)."""
    missing_field_cases = " ".join(
        f"WHEN {name} IS NULL THEN '{MISSING_FIELD_PREFIX}{name}'"
        for name in REQUIRED_FIELDS
    )
    validated_df = calls_df.where("call_type = 'register'").withColumns(
        {
            "error_message": F.expr(f"CASE {missing_field_cases} END"),
            "header": F.expr("coalesce(header, true)"),
            "is_active": F.expr("coalesce(is_active, true)"),
            "last_loaded_at": F.expr("CAST(NULL AS timestamp_ntz)"),
            "created_at": F.col("called_at"),
            "updated_at": F.col("called_at"),
        }
    )
    return validated_df.select("call_id", "error_message", *CONTROL_COLUMNS)


def apply_calls(registrations_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Apply register, deactivate and update_watermark calls in call_id order and return each source's configuration.

    A registration replaces the whole row, so only the latest one matters, along with the latest subsequent call of
    each other type. This needs a single aggregation rather than an ordered replay of each source's calls.
    update_watermark sets the watermark to the call's `mark`, or to `called_at` if there is no `mark` column.
    """
    valid_df = (
        validate_registrations(calls_df)
        .where("error_message IS NULL")
        .drop("error_message")
    )
    watermark_expr = "mark" if "mark" in calls_df.columns else "called_at AS mark"
    updates_df = calls_df.where("call_type IN ('deactivate', 'update_watermark')")
    updates_df = updates_df.selectExpr(
        "source_id", "call_id", "call_type", "called_at", watermark_expr
    )

    def build_latest_call_expr(call_type: str) -> str:
        return f"max(if(call_type = '{call_type}', struct(call_id, called_at, mark), NULL))"

    def nullify_if_superseded(call_column: str) -> str:
        return f"if(newest.call_id IS NULL OR {call_column}.call_id > newest.call_id, {call_column}, NULL) AS {call_column}"

    return (
        union_all([registrations_df, valid_df, updates_df])
        .groupBy("source_id")
        .agg(
            _newest("call_type IS NULL", "call_id", "created_at"),
            F.expr(f"{build_latest_call_expr('deactivate')} AS deactivated"),
            F.expr(f"{build_latest_call_expr('update_watermark')} AS marked"),
        )
        .where("newest IS NOT NULL")
        .selectExpr(
            "source_id",
            "newest",
            nullify_if_superseded("deactivated"),
            nullify_if_superseded("marked"),
        )
        .selectExpr(
            *_build_select_exprs(
                "newest",
                last_loaded_at="if(marked IS NULL, newest.last_loaded_at, marked.mark)",
                is_active="newest.is_active AND deactivated IS NULL",
                updated_at="coalesce(greatest(deactivated, marked).called_at, newest.updated_at)",
            )
        )
    )


def _newest(condition: str, *order_by: str) -> Column:
    """Build an aggregate of the latest control row by `order_by` that matches `condition`, as the struct `newest`."""
    other_columns = [name for name in CONTROL_COLUMNS[1:] if name not in order_by]
    return F.expr(
        f"max(if({condition}, struct({', '.join([*order_by, *other_columns])}), NULL)) AS newest"
    )


def _build_select_exprs(struct_column: str, **overrides: str) -> list[str]:
    return [
        "source_id",
        *(
            f"{overrides.get(name, f'{struct_column}.{name}')} AS {name}"
            for name in CONTROL_COLUMNS[1:]
        ),
    ]


class ControlTable(JournaledTable):
    """Registry of source configurations. `read()` returns one row per source, including inactive sources."""

    schema = """
        source_id string, source_path string, file_format string, delimiter string, header boolean,
        target_table string, load_type string, watermark_column string, last_loaded_at timestamp_ntz,
        dq_rules string, is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz
    """
    note_schema = """
        called_at timestamp_ntz, call_type string, source_id string, source_path string, file_format string,
        delimiter string, header boolean, target_table string, load_type string, watermark_column string,
        dq_rules string, is_active boolean, mark timestamp_ntz
    """

    def apply(self, stored_df: DataFrame, journal_df: DataFrame | None) -> DataFrame:
        if journal_df is None:
            return get_latest_registrations(stored_df)
        return apply_calls(
            stored_df, journal_df.withColumnRenamed(JOURNAL_SEQUENCE_COLUMN, "call_id")
        )

    def active(self) -> DataFrame:
        """Return the active sources. A null is_active is treated as inactive."""
        return self.read().where("is_active")

    def active_sources(self) -> list[Source]:
        rows = self.active().collect()
        return sorted(
            (Source(**row.asDict()) for row in rows),
            key=lambda source: source.source_id,
        )

    def source(self, source_id: str) -> Source:
        """Look up a source by ID, whether or not it is active."""
        rows = self.read().where(F.col("source_id") == source_id).collect()
        if not rows:
            raise UnknownSource(f"Source '{source_id}' is not in the control table")
        return Source(**rows[0].asDict())

    def register(self, **config: Any) -> None:
        """Upsert a source. Re-registering replaces the whole row, which also clears the watermark."""
        _validate_registration_config(config)
        self._call("register", **config)

    def deactivate(self, source_id: str) -> None:
        """Keep the source's row but stop loading it."""
        self._call("deactivate", source_id=source_id)

    def update_watermark(self, source_id: str) -> None:
        """Set the source's watermark to the current time."""
        now = self.clock()
        self.set_watermark(source_id, now, now)

    def set_watermark(
        self,
        source_id: str,
        watermark: datetime | None,
        updated_at: datetime | None = None,
    ) -> None:
        """Set last_loaded_at to `watermark`, which can also rewind or clear it. `updated_at` defaults to now."""
        self._call(
            "update_watermark",
            source_id=source_id,
            mark=watermark,
            called_at=updated_at or self.clock(),
        )

    def add_rows(self, registrations_df: DataFrame) -> None:
        """Append prebuilt control rows, e.g. from another system. The latest row per source takes precedence."""
        self.consolidate()
        self.append(registrations_df.select(*CONTROL_COLUMNS))

    def register_all(self, calls_df: DataFrame) -> DataFrame:
        """Append the valid register calls and return the full `validate_registrations` result."""
        validated_df = validate_registrations(calls_df)
        self.add_rows(validated_df.where("error_message IS NULL"))
        return validated_df

    def apply_all(self, calls_df: DataFrame) -> None:
        """Apply a batch of calls and commit the result as a single version."""
        self.replace(apply_calls(self.stored(), calls_df), "apply_calls")

    def _call(self, call_type: str, **values: Any) -> None:
        self.note({"call_type": call_type, "called_at": self.clock(), **values})


def _validate_registration_config(config: Mapping[str, Any]) -> None:
    missing_field = next(
        (name for name in REQUIRED_FIELDS if config.get(name) is None), None
    )
    if missing_field:
        raise IncompleteRegistration(MISSING_FIELD_PREFIX + missing_field)
    for name, value in config.items():
        if name not in REQUIRED_FIELDS + OPTIONAL_FIELDS:
            raise ValueError(f"A registration has no field {name}")
        expected_type = bool if name in ("header", "is_active") else str
        if value is not None and not isinstance(value, expected_type):
            raise ValueError(f"{name} must be of type {expected_type.__name__}")
