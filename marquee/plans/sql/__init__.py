"""Reference SQL for the reports, one file per report, named after it.

Each file states in plain SQL (the dialect shared by DuckDB and most
warehouses) what the report of the same name returns, over views named after
the input tables.  The tests run it on DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources

# importlib.resources also reads the files when the package ships as a zip
# (spark-submit --py-files).
_FILES = resources.files(__name__)


def names() -> list[str]:
    return sorted(p.name[: -len(".sql")] for p in _FILES.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return _FILES.joinpath(f"{name}.sql").read_text(encoding="utf-8")
