"""Named analyses over a collection stored under a root folder.

Every function here takes ``(spark, root)``, where ``root`` holds the
collection's Parquet tables (``grid_files``, ``grid_values`` and, for the
place and run analyses, ``places`` and ``run_log``), and returns a
DataFrame. Reference SQL for checking them lives in ``plans/sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what the analysis ``name`` returns, over views named like the tables.

    Bodies that read observations start from the ``obs`` view defined in
    ``observations.sql`` (decoded, de-duplicated values).
    """
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.lstrip().startswith("-- standalone"):
        return body
    prelude = (SQL_DIR / "observations.sql").read_text().strip()
    body = body.strip()
    joiner = "\n" if body[:6].upper() == "SELECT" else ",\n"
    return f"WITH {prelude}{joiner}{body}"


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "observations")
