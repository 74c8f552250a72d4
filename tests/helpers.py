"""Comparison helpers shared by the tests."""

import datetime
import math

import duckdb

RAW_TABLES = ["raw_circuits", "raw_constructors", "raw_races", "raw_drivers", "raw_results",
              "raw_qualifying", "raw_pit_stops", "raw_lap_times", "raw_status"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck(archive_dir, sql):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{archive_dir}/{t}.parquet'")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same_rows(got, expected):
    g, e = normalized(got), normalized(expected)
    assert len(g) == len(e), f"{len(g)} rows vs {len(e)} expected"
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and abs(x - y) <= 1e-6 * max(1, abs(x), abs(y)), (a, b)
            else:
                assert x == y, (a, b)
