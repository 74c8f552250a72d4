"""Other ways to score drivers: one points scale for all seasons, and whom they beat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.latest import distinct_rows

#: Points for places 1, 2, 3 and so on.
MODERN_SCALE = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def standings_rescored(results: DataFrame, races: DataFrame, scale: Sequence[float] = MODERN_SCALE) -> DataFrame:
    """Per season and driver: awarded points and rank beside those under ``scale``.

    Ranks order by points, then wins; ties share a rank. The rank windows see one
    row per driver and season, after the aggregation.
    """
    seasons = races.filter(F.col("race_year").isNotNull()).select("race_id", "race_year").dropDuplicates(["race_id"])
    rows = distinct_rows(results).filter(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()).join(seasons, "race_id")
    place = F.col("position")
    scored = F.when(place.between(1, len(scale)), F.get(F.array(*[F.lit(float(p)) for p in scale]), place - 1)).otherwise(0.0)
    totals = rows.groupBy("race_year", "driver_id").agg(
        F.count(F.when(place == 1, True)).alias("wins"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("awarded_points"),
        F.sum(scored).alias("rescored_points"),
    )

    def rank(points: str):
        return F.rank().over(Window.partitionBy("race_year").orderBy(F.desc(points), F.desc("wins")))

    return totals.select(
        "race_year", "driver_id", "wins", "awarded_points", rank("awarded_points").alias("awarded_rank"),
        "rescored_points", rank("rescored_points").alias("rescored_rank"))


def driver_dominance_network(results: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, most_steps: int = 200) -> DataFrame:
    """Per driver with a place anywhere: drivers beaten and lost to, counted per race,
    and a score that sums to 1 over all drivers.

    Every driver hands their score on to those who beat them, in equal parts per
    defeat; unbeaten drivers hand theirs to everybody. A step sums, within a race,
    what the drivers behind hand on, so pairs of drivers are never listed. It stops
    when no score changes by more than ``tolerance`` of its value.
    """
    places = (results.filter(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("position").isNotNull())
              .groupBy("race_id", "driver_id").agg(F.min("position").alias("place")))
    race = Window.partitionBy("race_id").orderBy("place")
    behind, ahead = race.rangeBetween(1, Window.unboundedFollowing), race.rangeBetween(Window.unboundedPreceding, -1)
    places = places.select("race_id", "driver_id", "place", F.count(F.lit(1)).over(behind).alias("beaten"),
                           F.count(F.lit(1)).over(ahead).alias("lost")).checkpoint()
    drivers = places.groupBy("driver_id").agg(F.sum("beaten").alias("beaten"), F.sum("lost").alias("lost")).checkpoint()
    count = drivers.count()
    scores = drivers.withColumn("score", F.lit(1.0 / max(count, 1)))
    unbeaten = F.coalesce(F.sum(F.when(F.col("lost") == 0, F.col("score"))), F.lit(0.0)).alias("unbeaten")
    shared = scores.agg(unbeaten).first().unbeaten
    for _ in range(most_steps if count else 0):
        handed = scores.filter("lost > 0").select("driver_id", (F.col("score") / F.col("lost")).alias("part"))
        received = (places.select("race_id", "driver_id", "place").join(handed, "driver_id", "left")
                    .select("driver_id", F.sum("part").over(behind).alias("part"))
                    .groupBy("driver_id").agg(F.sum("part").alias("received")))
        base = (1 - damping) / count + damping * shared / count
        stepped = scores.withColumnRenamed("score", "before").join(received, "driver_id").select(
            "driver_id", "beaten", "lost", "before",
            (F.lit(base) + damping * F.coalesce("received", F.lit(0.0))).alias("score")).checkpoint()
        state = stepped.agg(unbeaten, F.max(F.abs(F.col("score") / F.col("before") - 1)).alias("change")).first()
        scores, shared = stepped.drop("before"), state.unbeaten
        if state.change <= tolerance:
            break
    return scores.select("driver_id", "beaten", "lost", "score")
