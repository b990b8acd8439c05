"""Gold layer: full-refresh tables and incrementally maintained aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.environment import Environment
from tierhouse.functions.columns import column, quoted
from tierhouse.functions.money import total
from tierhouse.operators.joins import union_all
from tierhouse.session import run_in_parallel
from tierhouse.tables.markers import Version
from tierhouse.tables.versioned import VersionedTable
from tierhouse.tables.writes import add_to_totals, upsert_latest

_LINES_VERSION_PROPERTY = "lines_version"


def publish(env: Environment, name: str, df: DataFrame) -> DataFrame:
    """Overwrite `gold.<name>` in one audited run and return the stored table."""
    table = env.table(f"gold.{name}")
    with env.audit.run(name, "gold") as run:
        version = table.replace(df)
        run.rows_processed = version.total_rows
    return table.read(version.version)


def publish_all(
    env: Environment, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish multiple independent tables in parallel."""
    return dict(
        zip(
            tables,
            run_in_parallel(
                env.spark, lambda name: publish(env, name, tables[name]), tables
            ),
        )
    )


@dataclass(frozen=True)
class IncrementalTotals:
    """Maintains line_count and net per group over the current line items of a feed that includes corrections.

    `lines` stores the latest record for each key, along with its group. After a batch is merged into it, rows from the
    replaced data directories are subtracted from `totals` and rows from the new ones are added. A corrected line is
    therefore retracted from its previous group, and a refresh needs no join and never scans unchanged directories.
    """

    lines: VersionedTable
    totals: VersionedTable
    keys: Sequence[str]
    groups: Sequence[str]
    amount: str = "amount"
    sequence: str = "record_id"
    classify: Callable[[DataFrame], DataFrame] = lambda df: df

    def apply(self, df: DataFrame) -> Version:
        """Apply a batch and return the new totals version. Replaying a batch leaves the totals unchanged."""
        self.merge_lines(df)
        return self.refresh()

    def merge_lines(self, df: DataFrame, properties: Mapping | None = None) -> Version:
        required_columns = dict.fromkeys(
            [*self.keys, self.sequence, *self.groups, self.amount]
        )
        classified_df = self.classify(df).select(*map(quoted, required_columns))
        return upsert_latest(
            self.lines, classified_df, self.keys, self.sequence, properties
        )

    def refresh(self, properties: Mapping | None = None) -> Version:
        """Update the totals for groups that changed since the last refresh, in a single table version."""
        last_version = self.totals.head().properties.get(_LINES_VERSION_PROPERTY)
        current_version = self.lines.version().version
        properties = {**(properties or {}), _LINES_VERSION_PROPERTY: current_version}
        if last_version is None or last_version not in self.lines.readable_versions():
            return self.totals.replace(
                self._summed({1: self.lines.read(current_version)}),
                properties=properties,
            )
        lines_by_sign = {
            1: self.lines.read_unshared(current_version, last_version),
            -1: self.lines.read_unshared(last_version, current_version),
        }
        return add_to_totals(
            self.totals, self._summed(lines_by_sign), self.groups, properties
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the groups whose totals differ between `version` and the current version."""
        snapshots = {"old": self.totals.read(version), "new": self.totals.read()}
        combined_df = union_all(
            df.withColumnsRenamed(
                {"line_count": f"{prefix}_lines", "net": f"{prefix}_net"}
            )
            for prefix, df in snapshots.items()
        )
        count_exprs = (
            F.zeroifnull(F.sum(f"{prefix}_lines")).alias(f"{prefix}_lines")
            for prefix in snapshots
        )
        net_exprs = (
            total(f"{prefix}_net").alias(f"{prefix}_net") for prefix in snapshots
        )
        comparison_df = combined_df.groupBy(*map(quoted, self.groups)).agg(
            *count_exprs, *net_exprs
        )
        return comparison_df.where("old_lines != new_lines OR old_net != new_net")

    def _summed(self, lines_by_sign: Mapping[int, DataFrame]) -> DataFrame:
        signed_df = union_all(
            df.withColumn("_sign", F.lit(sign)) for sign, df in lines_by_sign.items()
        )
        totals_df = signed_df.groupBy(*map(quoted, self.groups)).agg(
            F.sum("_sign").alias("line_count"),
            total(
                F.when(F.col("_sign") > 0, column(self.amount)).otherwise(
                    -column(self.amount)
                )
            ).alias("net"),
        )
        return totals_df.where("line_count != 0 OR net != 0")
