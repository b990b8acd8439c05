"""Metadata-driven medallion (bronze, silver, gold) pipelines on PySpark, with each source defined by a control table row."""

from tierhouse.environment import Environment
from tierhouse.layers.bronze import BronzeLoader
from tierhouse.layers.silver import SilverTable, refine_all
from tierhouse.layers.workflow import Workflow
from tierhouse.quality.validation import Verdict, validate
from tierhouse.session import build_session
from tierhouse.sources.reader import SourceReader
from tierhouse.tables.upkeep import clone, optimize, restore, vacuum
from tierhouse.tables.versioned import VersionedTable
from tierhouse.tables.writes import load_by_key, merge_into

__all__ = [
    "BronzeLoader",
    "Environment",
    "SilverTable",
    "SourceReader",
    "Verdict",
    "VersionedTable",
    "Workflow",
    "build_session",
    "clone",
    "load_by_key",
    "merge_into",
    "optimize",
    "refine_all",
    "restore",
    "vacuum",
    "validate",
]
