"""Compare a Spark job with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(location: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(location, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def canon(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, canon(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    return v


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=False) for r in df.collect()]


def same_rows(actual: list[dict], expected: list[dict], columns: list[str] | None = None) -> None:
    cols = columns or (list(expected[0].keys()) if expected else list(actual[0].keys()) if actual else [])
    a = sorted((tuple(canon(r[c]) for c in cols) for r in actual), key=repr)
    e = sorted((tuple(canon(r[c]) for c in cols) for r in expected), key=repr)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference:\n spark  {x}\n duckdb {y}"


def parse_json_column(rows: list[dict], col: str) -> list[dict]:
    return [{**r, col: json.loads(r[col])} for r in rows]
