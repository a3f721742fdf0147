"""Order-independent comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("order_export", "product_catalog", "customer_master", "reason_actions",
          "season_weights", "saved_slices")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``sf_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(sf_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, float) and math.isnan(v):
        return None
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def differences(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when both results hold the same rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    if s_cols != d_cols:
        return [f"columns differ: spark {s_cols} vs duckdb {d_cols}"]
    if len(s_rows) != len(d_rows):
        return [f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"]
    s_rows.sort(key=_key)
    d_rows.sort(key=_key)
    out = []
    for a, b in zip(s_rows, d_rows):
        if not all(_close(x, y) for x, y in zip(a, b)):
            bad = [(c, x, y) for c, x, y in zip(s_cols, a, b) if not _close(x, y)]
            out.append(f"row differs at {bad[:4]}")
            if len(out) >= limit:
                break
    return out
