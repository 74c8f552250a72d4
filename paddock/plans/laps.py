"""Lap-chart analyses over the processed lap_times table.

Lap times are the largest feed, and one driver holds about a tenth of them.
Every per-car step is keyed by (race, car), which a single race bounds, and
per-driver or per-circuit results come from partial aggregates, so the busy
driver never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.latest import distinct_clustered
from paddock.operators.ranking import least_of_small_groups

CAR = ("race_id", "driver_id")


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """Every race's fastest recorded lap, all tied cars included."""
    best = least_of_small_groups(lap_times, ["race_id"], "milliseconds")
    return best.select("race_id", "driver_id", "lap", F.col("milliseconds").alias("best_ms"), "time").distinct()


def lap_time_stats(lap_times: DataFrame) -> DataFrame:
    """Per race and car: distinct laps, timed rows, best, worst, mean and sample
    standard deviation of lap times, last lap."""
    rows = distinct_clustered(lap_times, CAR)
    return rows.groupBy(*CAR).agg(
        F.countDistinct("lap").alias("laps"),
        F.count("milliseconds").alias("timed_laps"),
        F.min("milliseconds").alias("best_ms"),
        F.max("milliseconds").alias("worst_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
        F.max("lap").alias("last_lap"),
    )


def laps_led(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver: laps completed in first place, and races led."""
    seasons = races.select("race_id", "race_year").dropDuplicates(["race_id"])
    led = (lap_times.filter(F.col("position") == 1).select("race_id", "driver_id", "lap")
           .distinct().join(seasons, "race_id"))
    return led.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("laps_led"),
        F.countDistinct("race_id").alias("races_led"),
    )


def position_changes(lap_times: DataFrame) -> DataFrame:
    """Per race and car: places gained and lost lap by lap, position changes,
    first and last running positions."""
    rows = distinct_clustered(lap_times, CAR).filter(F.col("position").isNotNull())
    by_lap = Window.partitionBy(*CAR).orderBy("lap", "position")
    delta = rows.withColumn("_prev", F.lag("position").over(by_lap)).withColumn(
        "_d", F.col("position") - F.col("_prev"))
    return delta.groupBy(*CAR).agg(
        F.sum(F.when(F.col("_d") < 0, -F.col("_d")).otherwise(0)).cast("bigint").alias("gained"),
        F.sum(F.when(F.col("_d") > 0, F.col("_d")).otherwise(0)).cast("bigint").alias("lost"),
        F.count(F.when(F.col("_d") != 0, True)).alias("changes"),
        F.min_by("position", F.struct("lap", "position")).alias("first_position"),
        F.max_by("position", F.struct("lap", F.col("position"))).alias("last_position"),
    )


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Per race, lap and car: elapsed time and gap to the car leading on elapsed
    time, over cars with an unbroken run of timed laps from lap 1."""
    rows = distinct_clustered(lap_times, CAR)
    by_lap = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = rows.select(
        *CAR, "lap", "milliseconds",
        F.row_number().over(Window.partitionBy(*CAR).orderBy("lap")).alias("_n"),
        F.sum(F.when(F.col("milliseconds").isNull(), 1).otherwise(0)).over(by_lap).alias("_gaps"),
        F.sum(F.col("milliseconds").cast("bigint")).over(by_lap).alias("elapsed_ms"),
    )
    # Lap n is kept while laps 1..n are all present (lap number equals its index)
    # and timed; the first break removes it and every later lap of the car.
    unbroken = run.withColumn("_ok", (F.col("lap") == F.col("_n")) & (F.col("_gaps") == 0)).withColumn(
        "_broken", F.sum(F.when(~F.col("_ok"), 1).otherwise(0)).over(by_lap))
    kept = unbroken.filter(F.col("_broken") == 0)
    field = Window.partitionBy("race_id", "lap")
    return kept.select(
        "race_id", "lap", "driver_id", "elapsed_ms",
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(field)).alias("gap_ms"),
        F.rank().over(field.orderBy("elapsed_ms")).alias("place"),
    )


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit, the fastest lap ever recorded there, ties included.

    Circuits are few and every one gathers more laps as data grows. Only the fastest laps
    of each race can be records, and every task passes on no more than its own records
    (Spark's rank limit) before a circuit's rows come together.
    """
    seasons = races.select("race_id", "race_year", "circuit_id").dropDuplicates(["race_id"])
    fastest = least_of_small_groups(lap_times.select("race_id", "driver_id", "lap", "milliseconds"), ["race_id"], "milliseconds")
    best = least_of_small_groups(fastest.join(seasons, "race_id"), ["circuit_id"], "milliseconds")
    return best.select("circuit_id", "race_id", "driver_id", "lap",
                       F.col("milliseconds").alias("record_ms"), "race_year").distinct()
