"""Helpers to compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import os

import pandas as pd

TABLES = ("members", "signals", "snapshots", "feed_landing", "metric_log", "season_calendar")


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    """Run DuckDB SQL over the Parquet tables of ``tables_dir``, registered as views."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(value, digits: int):
    """A comparable form of one value: NULL-like values become None, floats are rounded."""
    if value is None:
        return None
    if isinstance(value, (list, tuple, dict)):
        return str(value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item") and not isinstance(value, pd.Timestamp):
        value = value.item()
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        value = round(value, digits) + 0.0
        return int(value) if value.is_integer() and abs(value) < 2 ** 53 else value
    if isinstance(value, int):
        return value
    if isinstance(value, pd.Timestamp):
        return value.tz_convert(None) if value.tzinfo else value
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return pd.Timestamp(value)
    return value


def normalized_rows(frame: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    """Rows as tuples of rounded, NULL-normalised values, sorted."""
    rows = [tuple(_cell(v, digits) for v in rec)
            for rec in frame[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def diff_frames(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6,
                limit: int = 5) -> list[str]:
    """Differences between two results as readable lines; empty when they agree."""
    columns = list(expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    if missing:
        return [f"missing columns {missing}"]
    a, e = normalized_rows(actual, columns, digits), normalized_rows(expected, columns, digits)
    if a == e:
        return []
    out = [f"row counts {len(a)} vs {len(e)}"]
    sa, se = set(a), set(e)
    out += [f"only in actual: {r}" for r in list(sa - se)[:limit]]
    out += [f"only in expected: {r}" for r in list(se - sa)[:limit]]
    return out
