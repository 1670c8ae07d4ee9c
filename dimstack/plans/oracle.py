"""SQL restatements of reports, for DuckDB over the same tables (each input
registered as a view under its table name).  Each lives in ``sql/`` beside
the reports as ``<report>.sql`` and states what the report returns
independently of the Spark plan; tests compare the two."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


USES_FACT = "-- uses: fact"


def load_sql() -> dict[str, str]:
    """``<report>.sql`` files; one starting with ``-- uses: fact`` is
    prefixed with the shared ``_fact_ctes.sql`` building blocks."""
    prefix = (SQL_DIR / "_fact_ctes.sql").read_text()
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        if p.stem.startswith("_"):
            continue
        text = p.read_text()
        out[p.stem] = prefix + text if text.startswith(USES_FACT) else text
    return out


ORACLE_SQL: dict[str, str] = load_sql()
