"""Reference SQL (DuckDB dialect) stating what several published tables hold.

Each ``<table>.sql`` file continues the WITH list of ``fact_ctes.sql`` (the
order fact built from the raw tables, plus its valid rows) and ends in the
SELECT of that table.  The test suite runs them with DuckDB over the same raw
Parquet files, registered as views named after the raw tables, and compares
the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the tables that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "fact_ctes.sql"
    )


def reference_sql(name: str) -> str:
    """Complete DuckDB query for table ``name``."""
    return _read("fact_ctes") + "\n" + _read(name)
