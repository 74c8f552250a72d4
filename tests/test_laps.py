"""The fastest laps of a race, over rows made up for the test."""

from paddock.plans import laps

COLUMNS = "race_id long, driver_id long, lap int, time string, milliseconds int, ingestion_date timestamp"


def _laps(spark):
    return spark.createDataFrame([
        (1, 7, 3, "1:20", 80_000, None), (1, 7, 3, "1:20", 80_000, None), (1, 8, 5, "1:20", 80_000, None),
        (1, 9, 1, "1:25", 85_000, None), (2, 7, 1, None, None, None), (3, 9, 2, "1:19", 79_000, None)], COLUMNS)


def _scans(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD")


def test_fastest_laps_keep_ties_and_read_the_laps_once(spark):
    fastest = laps.fastest_lap_per_race(_laps(spark))
    assert sorted((r.race_id, r.driver_id, r.best_ms) for r in fastest.collect()) == [(1, 7, 80_000), (1, 8, 80_000), (3, 9, 79_000)]
    assert _scans(fastest) == 1


def test_circuit_records_keep_ties_of_several_races(spark):
    races = spark.createDataFrame([(1, 2020, 5), (2, 2020, 5), (3, 2021, 6)], "race_id long, race_year int, circuit_id long")
    records = laps.circuit_lap_records(_laps(spark), races)
    assert sorted((r.circuit_id, r.driver_id, r.record_ms) for r in records.collect()) == [(5, 7, 80_000), (5, 8, 80_000), (6, 9, 79_000)]
    assert _scans(records) == 2  # the laps and the races, once each
