"""End-to-end bronze, silver and gold workflow. Run daily by a scheduler, and safe to rerun."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tierhouse.environment import Environment
from tierhouse.errors import LoadStopped
from tierhouse.layers.bronze import BronzeLoader
from tierhouse.layers.gold import publish_all
from tierhouse.layers.silver import SilverTable, refine_all


@dataclass(frozen=True)
class Workflow:
    """A pipeline definition. `gold` maps each report name to the function or SQL query that builds it from silver.

    Silver tables come from the stored configuration, plus any in `silver` that need custom code.
    """

    silver: Sequence[SilverTable] = ()
    gold: Mapping[str, Callable[[Environment], DataFrame] | str] = field(
        default_factory=dict
    )

    def run(
        self, loader: BronzeLoader, job_id: str | None = None
    ) -> dict[str, DataFrame]:
        """Load all active sources, process new rows into silver, then publish and return the gold reports.

        Sources run in parallel within a layer. A layer starts only if the previous one succeeded completely.
        """
        env = loader.env
        results = loader.run_all(fail_fast=False, job_id=job_id)
        failed = [result for result in results if result.error]
        if failed:
            failed_ids = ", ".join(result.source_id for result in failed)
            raise LoadStopped(
                f"The bronze layer failed for {failed_ids}", results
            ) from failed[0].error

        refine_all(env, self.silver)
        reports = {
            name: env.sql(query) if isinstance(query, str) else query(env)
            for name, query in self.gold.items()
        }
        return publish_all(env, reports)
