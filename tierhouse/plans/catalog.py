"""Job registry: discovers jobs by name and loads the SQL that defines their expected results."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tierhouse import plans

Job = Callable[[SparkSession, str], DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job named `<area>.<function name>`."""
    area = function.__module__.split(".")[-2]
    _JOBS[f"{area}.{function.__name__}"] = function
    return function


def all_jobs() -> dict[str, Job]:
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def expected_sql(function: Job) -> str | None:
    """Return the job's reference DuckDB query over views named after the feeds, or None if it has no SQL file."""
    sql_file = (
        resources.files(function.__module__.rpartition(".")[0])
        / f"{function.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    shared_sql = (resources.files(plans) / "shared_definitions.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
