"""Test that the documentation is in sync with the code."""

from __future__ import annotations

from pathlib import Path

from tierhouse.plans.catalog import all_jobs

REPO_ROOT = Path(__file__).resolve().parents[1]


def test_documented_jobs_match_catalog():
    documented_jobs = {
        line
        for line in (REPO_ROOT / "JOBS.md").read_text("utf-8").splitlines()
        if line.startswith("| `")
    }
    assert documented_jobs == {
        f"| `{name}` | {job.__doc__.splitlines()[0]} |"
        for name, job in all_jobs().items()
    }
