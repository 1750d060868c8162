"""Comparison of Spark results with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / scale)


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in Path(base).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None):
    cols = columns or spark_df.columns
    got = normalized([tuple(r) for r in spark_df.select(*cols).collect()])
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})")
    want = normalized(rel.fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs expected {w}"
