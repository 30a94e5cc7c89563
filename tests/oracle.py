"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb


def duck(sf_dir: str):
    con = duckdb.connect()
    for f in os.listdir(sf_dir):
        if f.endswith(".parquet"):
            files = os.path.join(sf_dir, f, "*.parquet" if os.path.isdir(os.path.join(sf_dir, f)) else "").rstrip("/")
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{files}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.6g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return normalise(df.collect())


def duck_rows(sf_dir: str, sql: str) -> list:
    return normalise(duck(sf_dir).execute(sql).fetchall())


def assert_same(df, sf_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(sf_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
