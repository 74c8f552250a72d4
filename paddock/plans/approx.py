"""Approximate statistics over the full raw lap and pit feeds.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts use HyperLogLog++ (``approx_count_distinct``): both are partial
aggregates, so each task keeps a small sketch per group whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of the quantile sketch is about 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _latest_races(raw_races_snapshot: DataFrame) -> DataFrame:
    return (raw_races_snapshot.select(F.col("raceId"), F.col("circuitId").alias("circuit_id"),
                                      F.col("year").alias("race_year"))
            .dropDuplicates(["raceId"]))


def approx_lap_time_percentiles(raw_lap_times: DataFrame, raw_races_snapshot: DataFrame) -> DataFrame:
    """Per circuit and season: exact lap count, approximate median and 90th percentile."""
    laps = raw_lap_times.filter(F.col("milliseconds").isNotNull()).join(_latest_races(raw_races_snapshot), "raceId")
    q = F.percentile_approx("milliseconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return (laps.groupBy("circuit_id", "race_year").agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
            .select("circuit_id", "race_year", "laps", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms")))


def approx_distinct_drivers(raw_lap_times: DataFrame, raw_results: DataFrame,
                            raw_races_snapshot: DataFrame) -> DataFrame:
    """Per season: approximate distinct drivers in the lap charts and in results."""
    races = _latest_races(raw_races_snapshot).select("raceId", "race_year")

    def per_season(df: DataFrame, out: str) -> DataFrame:
        return (df.filter(F.col("driverId").isNotNull()).join(races, "raceId")
                .groupBy("race_year").agg(F.approx_count_distinct("driverId", DISTINCT_RSD).alias(out)))

    laps = per_season(raw_lap_times, "lap_drivers").alias("l")
    results = per_season(raw_results, "result_drivers").alias("r")
    # A race without a season forms its own (NULL) season, as in GROUP BY.
    joined = laps.join(results, F.col("l.race_year").eqNullSafe(F.col("r.race_year")), "full")
    return joined.select(F.coalesce("l.race_year", "r.race_year").alias("race_year"),
                         F.coalesce("lap_drivers", F.lit(0)).alias("lap_drivers"),
                         F.coalesce("result_drivers", F.lit(0)).alias("result_drivers"))


def approx_pit_duration_quantiles(raw_pit_stops: DataFrame, raw_results: DataFrame,
                                  raw_races_snapshot: DataFrame) -> DataFrame:
    """Per season and team: exact stop count, approximate median and 95th percentile."""
    races = _latest_races(raw_races_snapshot).select("raceId", "race_year")
    teams = (raw_results.filter(F.col("raceId").isNotNull() & F.col("driverId").isNotNull())
             .groupBy("raceId", "driverId").agg(F.min("constructorId").alias("constructor_id"))
             .filter(F.col("constructor_id").isNotNull()))
    stops = (raw_pit_stops.filter(F.col("milliseconds").isNotNull())
             .join(teams, ["raceId", "driverId"]).join(races, "raceId"))
    q = F.percentile_approx("milliseconds", [0.5, 0.95], QUANTILE_ACCURACY)
    return (stops.groupBy("race_year", "constructor_id").agg(F.count(F.lit(1)).alias("stops"), q.alias("_q"))
            .select("race_year", "constructor_id", "stops", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p95_ms")))
