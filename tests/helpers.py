"""Comparison helpers: results as multisets of normalised rows."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "asDict"):
        return normalise(value.asDict(recursive=True))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, corpus_dir: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(corpus_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cols = ", ".join(f'"{c}"' for c in columns)
    rows = con.execute(f"SELECT {cols} FROM ({sql}) q").fetchall()
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a, only_b = a - b, b - a
    return f"only in first: {list(only_a.elements())[:n]}; only in second: {list(only_b.elements())[:n]}"
