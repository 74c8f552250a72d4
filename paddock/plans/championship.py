"""Chances in the running championship.

Each trial plays the season to its end: every race still to come repeats one of the races
held so far. A driver's chance is the share of trials that end with the driver in that place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.latest import distinct_rows

#: A chance from this many trials has a standard error of 0.0035 at most.
TRIALS = 20_000
#: A season's points are sent whole to every task up to this many rows (one per race and
#: driver); beyond, both sides are shuffled by race.
BROADCAST_ROWS = 500_000


def title_chances(results: DataFrame, races: DataFrame, season: int, trials: int = TRIALS, seed: int = 1) -> DataFrame:
    """Per driver of the season: points and wins so far, and the chances of ending it first
    and among the first three. Equal points are decided by wins; drivers equal in both share
    the place. With no race left the chances are 0 or 1.

    Draws are hashes of trial and race, so a task that runs again draws the same. A trial's
    rows are made in one task and stay there up to the sum over all trials, unless the
    season's points are too many to be sent to every task.
    """
    calendar = races.where(F.col("race_year") == season).select("race_id").distinct()
    rows = distinct_rows(results).where("driver_id IS NOT NULL").join(calendar, "race_id")
    scores = rows.groupBy("race_id", "driver_id").agg(
        F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
    calendar_order = Window.partitionBy(F.lit(season)).orderBy("race_id")  # one row per race of one season
    held = scores.select("race_id").distinct().withColumn("race", F.row_number().over(calendar_order))
    scores = scores.join(held, "race_id").drop("race_id").checkpoint()
    n_scores, n_held = scores.agg(F.count("*"), F.count_distinct("race")).head()
    to_come = calendar.count() - n_held

    results_of = F.sequence(F.lit(1), F.lit(n_held))
    if to_come:
        results_of = F.concat(results_of, F.transform(
            F.sequence(F.lit(1), F.lit(to_come)),
            lambda i: (F.pmod(F.xxhash64(F.lit(seed), "id", i), F.lit(max(n_held, 1))) + 1).cast("int")))
    played = results.sparkSession.range(trials if to_come else 1).select(F.col("id").alias("trial"), F.explode(results_of).alias("race"))
    ends = (played.join(F.broadcast(scores) if n_scores <= BROADCAST_ROWS else scores, "race")
            .groupBy("trial", "driver_id").agg(F.round(F.sum("points"), 6).alias("points"), F.sum("wins").alias("wins")))
    place = F.rank().over(Window.partitionBy("trial").orderBy(F.desc("points"), F.desc("wins")))
    chances = (ends.select("driver_id", place.alias("place")).groupBy("driver_id")
               .agg(F.avg((F.col("place") == 1).cast("int")).alias("title_chance"), F.avg((F.col("place") <= 3).cast("int")).alias("top3_chance")))
    so_far = scores.groupBy("driver_id").agg(F.sum("points").alias("points"), F.sum("wins").alias("wins"))
    return so_far.join(chances, "driver_id").select("driver_id", "points", "wins", "title_chance", "top3_chance")
