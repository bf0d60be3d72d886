"""Shared helpers: DuckDB views over a table folder and result comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("tweets", "graph_edges", "tweet_recaptures", "watch_handles")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, (bool, float, str)) or v is None:
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    try:
        return int(v)
    except (TypeError, ValueError):
        return v


def _key(t):
    return tuple((v is not None, type(v).__name__ if not isinstance(v, (int, float)) else "n",
                  round(v, 6) if isinstance(v, float) else v) for v in t)


def same_rows(a, b, rel=1e-9, abs_=1e-12) -> bool:
    a = sorted([tuple(norm(v) for v in r) for r in a], key=_key)
    b = sorted([tuple(norm(v) for v in r) for r in b], key=_key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_):
                    return False
            elif u != v:
                return False
    return True


def edges_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "src string, dst string")


def as_dict(df, key="node", value="rank"):
    return {r[key]: r[value] for r in df.collect()}
