"""Compare a Spark DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

SHEETS = ("order_sheet", "sale_sheet", "staff_sheet")


def duck_rows(folder: str, sql: str, tables=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [os.path.basename(p)[: -len(".parquet")] for p in glob.glob(f"{folder}/*.parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def normalized(rows, drop_idx=()):
    out = []
    for r in rows:
        out.append(tuple(_norm(v) for i, v in enumerate(r) if i not in drop_idx))
    return sorted(out, key=_key)


def assert_same(df, folder: str, sql: str, ignore=(), tables=None):
    """Assert the DataFrame equals the DuckDB result as a multiset of rows."""
    cols, expected = duck_rows(folder, sql, tables)
    assert list(df.columns) == cols, f"columns differ:\n{df.columns}\n{cols}"
    idx = {cols.index(c) for c in ignore}
    got = normalized([tuple(r) for r in df.collect()], idx)
    want = normalized(expected, idx)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    if bad:
        g, w = bad[0]
        diffs = [(cols[i] if not idx else i, a, b) for i, (a, b) in enumerate(zip(g, w)) if a != b]
        raise AssertionError(f"{len(bad)} rows differ; first: {diffs}\nspark={g}\nref={w}")
