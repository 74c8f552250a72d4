"""Podium forecasts that only look back.

A start's chance comes from the share of earlier starts from the same grid slot that ended
on the podium, and from how the driver did in recent seasons against what the slots
promised then. Every number used for a season is a sum over earlier seasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Starts that the overall share counts as in a slot's share, and expected podiums that "as
#: promised" counts as in a driver's form.
SLOT_PRIOR, FORM_PRIOR = 10, 5
#: Seasons that a driver's form looks back on.
FORM_SEASONS = 3


def podium_forecast(results: DataFrame, races: DataFrame, first_season: int = 2016) -> DataFrame:
    """Per race and driver of seasons from ``first_season`` on: race_year, podium, and
    podium_chance, learned from earlier seasons. Without any, every chance is one half.

    Sums over seasons run on one row per season and slot or driver, so no window holds starts.
    """
    on_podium = F.coalesce(F.col("position").between(1, 3), F.lit(False))
    seasons = races.select("race_id", "race_year").where("race_id IS NOT NULL AND race_year IS NOT NULL").distinct()
    starts = (results.where("race_id IS NOT NULL AND driver_id IS NOT NULL").groupBy("race_id", "driver_id")
              .agg(F.max(on_podium).alias("podium"), F.coalesce(F.min("grid"), F.lit(-1)).alias("slot")).join(seasons, "race_id"))
    hit = F.sum(F.col("podium").cast("int"))

    def earlier(*keys: str, since: int = Window.unboundedPreceding) -> Window:
        return Window.partitionBy(*keys).orderBy("race_year").rangeBetween(since, -1)

    def total(name: str, window: Window) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    overall = starts.groupBy("race_year").agg(hit.alias("hits"), F.count("*").alias("n"))
    overall = overall.select("race_year", (F.sum("hits").over(earlier()) / F.sum("n").over(earlier())).alias("share"))
    slots = starts.groupBy("race_year", "slot").agg(hit.alias("hits"), F.count("*").alias("n"))
    slots = slots.join(overall, "race_year").select("race_year", "slot", (
        (total("hits", earlier("slot")) + SLOT_PRIOR * F.col("share")) / (total("n", earlier("slot")) + SLOT_PRIOR)).alias("slot_chance"))
    starts = starts.join(slots, ["race_year", "slot"])

    recent = earlier("driver_id", since=-FORM_SEASONS)
    form = starts.groupBy("race_year", "driver_id").agg(hit.alias("hits"), F.coalesce(F.sum("slot_chance"), F.lit(0.0)).alias("promised"))
    form = form.select("race_year", "driver_id", ((total("hits", recent) + FORM_PRIOR) / (total("promised", recent) + FORM_PRIOR)).alias("form"))
    odds = F.col("form") * F.col("slot_chance") / F.greatest(1 - F.col("slot_chance"), F.lit(1e-9))
    return (starts.where(F.col("race_year") >= first_season).join(form, ["race_year", "driver_id"])
            .select("race_id", "driver_id", "race_year", "podium", F.coalesce(odds / (1 + odds), F.lit(0.5)).alias("podium_chance")))
