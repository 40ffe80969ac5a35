"""Comparison helpers: Spark results against DuckDB reference SQL or Python expectations."""

from __future__ import annotations

import datetime
import math

import duckdb


def duck(data_dir: str, sql: str, tables=("incident_log", "intake_requests", "service_catalog")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, expected_cols, expected_rows, columns=None):
    cols = columns or list(expected_cols)
    got = canon(tuple(r[c] for c in cols) for r in df.select(*cols).collect())
    idx = [list(expected_cols).index(c) for c in cols]
    exp = canon(tuple(r[i] for i in idx) for r in expected_rows)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"first difference: {g} != {e}"
