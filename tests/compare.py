"""Helpers that compare a Spark result with rows computed another way."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = (
    "players",
    "player_activity",
    "player_tenure",
    "campaigns",
    "campaign_links",
    "acquisition_costs",
    "spend_bookings",
    "report_lines",
    "insight_files",
)


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_: float = 1e-6):
    """Equal key sets, and every other column equal (numbers within tolerance)."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    if not keys or len({tuple(_norm(r[k]) for k in keys) for r in expected.to_dict("records")}) < len(expected):
        # No key (or repeated rows by design): compare the rows as multisets.
        cols = sorted(expected.columns)
        rows = lambda df: sorted((tuple(_norm(r[c]) for c in cols) for r in df.to_dict("records")), key=repr)
        assert rows(actual) == rows(expected), "rows differ"
        return
    a = {tuple(_norm(r[k]) for k in keys): r for r in actual.to_dict("records")}
    e = {tuple(_norm(r[k]) for k in keys): r for r in expected.to_dict("records")}
    assert len(a) == len(actual), "duplicate keys in actual"
    missing = set(e) - set(a)
    extra = set(a) - set(e)
    assert not missing and not extra, f"missing {sorted(map(str, missing))[:5]} extra {sorted(map(str, extra))[:5]}"
    bad = []
    for k, er in e.items():
        ar = a[k]
        for c in expected.columns:
            x, y = _norm(ar[c]), _norm(er[c])
            if x is None or y is None:
                if x is not y:
                    bad.append((k, c, x, y))
            elif isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    bad.append((k, c, x, y))
            elif x != y:
                bad.append((k, c, x, y))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def spark_rows(df) -> pd.DataFrame:
    rows = [r.asDict() for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns)
