"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "producers", "rail_tariffs", "fx_rates", "exchange_trades", "exchange_deals", "trade_flows",
    "rail_shipments", "leads", "signed_contracts", "ad_stats", "web_events", "text_docs",
    "page_timings", "lead_visitors",
]


def data_root(sf: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return float(v)
    except ImportError:
        pass
    import datetime as dt

    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _rounded(v):
    """``v`` for ordering rows: sums taken in another order may differ in their last digits."""
    if isinstance(v, tuple):
        return tuple(map(_rounded, v))
    return round(v, 6) if isinstance(v, float) else v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda r: tuple((x is None, str(_rounded(x))) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def mismatches(spark_df, sql: str, root: str, limit: int = 5):
    """Differences between the Spark result and the DuckDB statement, as a list of messages."""
    con = duck(root)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    got_rows = [tuple(r) for r in spark_df.collect()]
    problems = []
    if [n.lower() for n in names] != [n.lower() for n in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} sql {names}")
        return problems
    e, g = _rows(expected), _rows(got_rows)
    if len(e) != len(g):
        problems.append(f"row count: spark {len(g)} sql {len(e)}")
    for x, y in zip(g, e):
        if not all(_close(a, b) for a, b in zip(x, y)):
            problems.append(f"spark {x}\n   sql {y}")
            if len(problems) >= limit:
                break
    return problems
