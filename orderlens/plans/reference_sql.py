"""Reference SQL (DuckDB dialect) that states what many jobs return.

``sql/fact_rows.sql`` spells out the raw-to-fact chain as named steps; each
other file in ``sql/`` appends the query of one job to that chain.  The tables
are expected as views named after the Parquet files (``order_export``,
``reason_actions``, ``product_catalog`` ...).  Tests run these statements with
DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
CHAIN = "fact_rows"


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("-- "))


def statement(name: str) -> str:
    """The complete statement for job ``name``."""
    body = _body(name).strip()
    if body.startswith(",") or body.upper().startswith("SELECT"):
        return _body(CHAIN).rstrip() + "\n" + body + "\n"
    return body + "\n"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != CHAIN)


def all_sql() -> dict[str, str]:
    return {name: statement(name) for name in names()}
