"""Approximate statistics against exact values: quantiles must sit within 1% of
the group size (at least one position) of the exact rank, and distinct counts
within 5% of the exact count."""

import math

import duckdb
import pytest

from paddock import jobs

from helpers import RAW_TABLES


def _con(path):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return con


def _check_quantile(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    assert positions, (got, q)
    assert min(abs(p - target) for p in positions) <= max(1, 0.01 * n), (got, q, n)


@pytest.mark.parametrize("archive", ["sf0.001", "odd"])
def test_lap_time_percentiles(spark, data_dir, archive):
    path = f"{data_dir}/{archive}"
    groups = {}
    for circuit, year, ms in _con(path).execute("""
        SELECT r.circuitId, r.year, l.milliseconds FROM raw_lap_times l
        JOIN raw_races r ON r.raceId = l.raceId AND r.file_date = (SELECT max(file_date) FROM raw_races)
        WHERE l.milliseconds IS NOT NULL""").fetchall():
        groups.setdefault((circuit, year), []).append(ms)
    rows = jobs.approx_lap_time_percentiles(spark, path).collect()
    assert {(r.circuit_id, r.race_year) for r in rows} == set(groups)
    for r in rows:
        values = groups[(r.circuit_id, r.race_year)]
        assert r.laps == len(values)
        _check_quantile(values, r.p50_ms, 0.5)
        _check_quantile(values, r.p90_ms, 0.9)


@pytest.mark.parametrize("archive", ["sf0.001", "odd"])
def test_pit_duration_quantiles(spark, data_dir, archive):
    path = f"{data_dir}/{archive}"
    groups = {}
    for year, team, ms in _con(path).execute("""
        WITH t AS (SELECT raceId, driverId, min(constructorId) AS c FROM raw_results
                   WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY ALL
                   HAVING min(constructorId) IS NOT NULL)
        SELECT r.year, t.c, p.milliseconds FROM raw_pit_stops p
        JOIN t ON t.raceId = p.raceId AND t.driverId = p.driverId
        JOIN raw_races r ON r.raceId = p.raceId AND r.file_date = (SELECT max(file_date) FROM raw_races)
        WHERE p.milliseconds IS NOT NULL""").fetchall():
        groups.setdefault((year, team), []).append(ms)
    rows = jobs.approx_pit_duration_quantiles(spark, path).collect()
    assert {(r.race_year, r.constructor_id) for r in rows} == set(groups)
    for r in rows:
        values = groups[(r.race_year, r.constructor_id)]
        assert r.stops == len(values)
        _check_quantile(values, r.p50_ms, 0.5)
        _check_quantile(values, r.p95_ms, 0.95)


@pytest.mark.parametrize("archive", ["sf0.001", "odd"])
def test_distinct_drivers(spark, data_dir, archive):
    path = f"{data_dir}/{archive}"
    exact = {}
    for feed, col in (("raw_lap_times", 0), ("raw_results", 1)):
        for year, n in _con(path).execute(f"""
            SELECT r.year, count(DISTINCT f.driverId) FROM {feed} f
            JOIN raw_races r ON r.raceId = f.raceId AND r.file_date = (SELECT max(file_date) FROM raw_races)
            WHERE f.driverId IS NOT NULL GROUP BY r.year""").fetchall():
            exact.setdefault(year, [0, 0])[col] = n
    rows = jobs.approx_distinct_drivers(spark, path).collect()
    assert {r.race_year for r in rows} == set(exact)
    for r in rows:
        for got, want in ((r.lap_drivers, exact[r.race_year][0]), (r.result_drivers, exact[r.race_year][1])):
            assert (got == 0) if want == 0 else abs(got - want) <= 0.05 * want
