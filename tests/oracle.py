"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("passengers", "manifest", "manifest_updates", "upload_lines", "tuning_grid")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def same_rows(spark_rows, duck, columns=None, rel=1e-6) -> None:
    """Assert equal multisets of rows, doubles within ``rel``."""
    dcols, drows = duck
    cols = columns or dcols
    s = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_rows), key=_key)
    idx = [dcols.index(c) for c in cols]
    d = sorted((tuple(_norm(r[i]) for i in idx) for r in drows), key=_key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    for a, b in zip(s, d):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
