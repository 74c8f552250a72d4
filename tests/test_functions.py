"""Column expressions: names, start timestamps, ISO dates, lap times and durations."""

import datetime

from pyspark.sql import functions as F

from paddock.functions import columns as C


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Ada", "Ash"), ("Bo ", "Birch"), (None, "Cedar")], "f string, s string")
    assert [r.n for r in df.select(C.full_name(F.col("f"), F.col("s")).alias("n")).collect()] == \
        ["Ada Ash", "Bo  Birch", None]


def test_race_start_keeps_unparsable_races_as_null(spark):
    rows = [("2021-03-28", "15:10:00"), ("2021-03-28", "\\N"), ("2021-03-28", "TBC"), ("2021-03-28", None),
            ("2021-03-28", "25:00:00"), (None, "15:10:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r.ts for r in df.select(C.race_start(F.col("d"), F.col("t")).alias("ts")).collect()]
    assert got[0] is not None and got[1:] == [None] * 5
    assert got[0].replace(tzinfo=None) == datetime.datetime(2021, 3, 28, 15, 10)


def test_iso_date(spark):
    df = spark.createDataFrame([("1990-01-31",), ("1990/01/31",), ("\\N",), (None,)], "d string")
    assert [r.x for r in df.select(C.iso_date(F.col("d")).alias("x")).collect()] == \
        [datetime.date(1990, 1, 31), None, None, None]


def test_lap_time_ms(spark):
    df = spark.createDataFrame([("1:32.755",), ("12:01.001",), ("",), ("\\N",), (None,), ("1:60.000",),
                                ("92.755",), ("1:32.75",)], "q string")
    assert [r.x for r in df.select(C.lap_time_ms(F.col("q")).alias("x")).collect()] == \
        [92755, 721001, None, None, None, None, None, None]


def test_duration_ms(spark):
    df = spark.createDataFrame([("24.281",), ("9.943",), ("11:26.318",), ("2:01.281",), ("60.000",),
                                ("1:5.000",), ("abc",), (None,)], "d string")
    assert [r.x for r in df.select(C.duration_ms(F.col("d")).alias("x")).collect()] == \
        [24281, 9943, 686318, 121281, None, None, None, None]
