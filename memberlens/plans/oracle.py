"""Reference SQL for the jobs, written for DuckDB over views named after the five tables.

Each ``sql/<job>.sql`` beside the jobs of a package states what one job returns, in plain joins and
sums without the Spark plans' shortcuts. The files are read here; nothing in the library executes them.
"""

from __future__ import annotations

from importlib import resources

PLANS, STREAMING = "memberlens.plans", "memberlens.streaming"


def names(package: str = PLANS) -> list[str]:
    """Jobs of a package that have a reference SQL file."""
    root = resources.files(package).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in root.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str, package: str = PLANS) -> str:
    """The reference SQL text of one job."""
    return resources.files(package).joinpath("sql", f"{name}.sql").read_text()


def exact_sql(name: str) -> str:
    """SQL for what an approximate job estimates, in the job's columns."""
    return resources.files(PLANS).joinpath("sql", "estimated", f"{name}.sql").read_text()
