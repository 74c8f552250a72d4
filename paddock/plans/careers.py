"""Analyses of the processed results and qualifying tables, keyed by ids.

Inputs are processed tables (the latest delivery of every race); rows identical
in every column are counted once where the analysis says so. Seasons and dates
come from the latest races snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, lap_time_ms
from paddock.operators.latest import distinct_rows


def driver_names(raw_drivers: DataFrame) -> DataFrame:
    """Per driver id of a raw drivers snapshot: 'forename surname' when the
    snapshot holds exactly one distinct row for the id, else NULL."""
    cols = [c for c in raw_drivers.columns if c != "file_date"]
    name = full_name(F.col("name.forename"), F.col("name.surname"))
    return (raw_drivers.groupBy(F.col("driverId").alias("driver_id"))
            .agg(F.count_distinct(F.struct(*cols)).alias("_rows"), F.max(name).alias("_name"))
            .select("driver_id", F.when(F.col("_rows") == 1, F.col("_name")).alias("driver_name")))


def driver_career_summary(results: DataFrame, races: DataFrame, raw_drivers: DataFrame) -> DataFrame:
    """Per driver id: races, wins, podiums, points, active seasons and their span.

    ``raw_drivers`` is the latest raw drivers snapshot, so ids whose rows differ
    only in fields the processed table drops still count as ambiguous.
    """
    rows = distinct_rows(results).filter(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
    seasons = races.select("race_id", "race_year").dropDuplicates(["race_id"])
    names = driver_names(raw_drivers)
    agg = (rows.join(seasons, "race_id", "left").groupBy("driver_id").agg(
        F.countDistinct("race_id").alias("races"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), True)).alias("podiums"),
        F.sum("points").alias("points"),
        F.countDistinct("race_year").alias("seasons"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
    ))
    return agg.join(names, "driver_id", "left").select(
        "driver_id", "driver_name", "races", "wins", "podiums", "points", "seasons", "first_year", "last_year")


def team_career_summary(results: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Per constructor id: entries, races, wins, podiums, points and seasons."""
    rows = distinct_rows(results).filter(F.col("race_id").isNotNull() & F.col("constructor_id").isNotNull())
    seasons = races.select("race_id", "race_year").dropDuplicates(["race_id"])
    names = (constructors.groupBy("constructor_id")
             .agg(F.count_distinct("name").alias("_n"), F.max("name").alias("_name"))
             .select("constructor_id", F.when(F.col("_n") == 1, F.col("_name")).alias("team")))
    agg = (rows.join(seasons, "race_id", "left").groupBy("constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("race_id").alias("races"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), True)).alias("podiums"),
        F.sum("points").alias("points"),
        F.countDistinct("race_year").alias("seasons"),
    ))
    return agg.join(names, "constructor_id", "left").select(
        "constructor_id", "team", "entries", "races", "wins", "podiums", "points", "seasons")


def _with_season(rows: DataFrame, races: DataFrame) -> DataFrame:
    """Rows of races present in the races snapshot, with their season."""
    seasons = races.select("race_id", "race_year").dropDuplicates(["race_id"])
    return rows.join(seasons, "race_id")


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, team and driver: duels with the one teammate of a race, how
    many were finished ahead, and how many distinct teammates were met.

    A duel is a (race, team) with exactly two drivers. Because there are exactly
    two, the teammate's id and place follow from the pair's sums, so no self-join
    is needed; the windows hold one race's entries of one team.
    """
    rows = distinct_rows(results).filter(
        F.col("race_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
    places = (_with_season(rows, races).groupBy("race_year", "race_id", "constructor_id", "driver_id")
              .agg(F.min("position_order").alias("place")))
    team = Window.partitionBy("race_id", "constructor_id")
    duels = (places.withColumn("_drivers", F.count(F.lit(1)).over(team))
             .filter(F.col("_drivers") == 2)
             .withColumn("mate", F.sum("driver_id").over(team) - F.col("driver_id"))
             .withColumn("mate_place", F.sum("place").over(team) - F.col("place"))
             .withColumn("_mate_place_known", F.count("place").over(team) == 2))
    ahead = F.when(F.col("_mate_place_known") & (F.col("place") < F.col("mate_place")), True)
    return duels.groupBy("race_year", "constructor_id", "driver_id").agg(
        F.count(F.lit(1)).alias("duels"),
        F.count(ahead).alias("ahead"),
        F.countDistinct("mate").alias("teammates"),
    )


def grid_vs_finish(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver: classified starts from a grid slot, mean and best
    places gained."""
    rows = _with_season(distinct_rows(results), races).filter(
        F.col("driver_id").isNotNull() & F.col("race_year").isNotNull() & F.col("position").isNotNull()
        & F.col("grid").isNotNull() & (F.col("grid") > 0))
    gained = F.col("grid") - F.col("position")
    return rows.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.avg(gained).alias("avg_gained"),
        F.max(gained).alias("best_gain"),
    )


def pole_conversion(results: DataFrame) -> DataFrame:
    """Per driver: starts from the first grid slot and how many became wins."""
    rows = distinct_rows(results).filter(F.col("driver_id").isNotNull() & (F.col("grid") == 1))
    return (rows.groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("poles"),
                 F.count(F.when(F.col("position") == 1, True)).alias("pole_wins"))
            .withColumn("conversion", F.col("pole_wins") / F.col("poles")))


def retirement_rates(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team: entries, unclassified entries, those marked 'R', and the rate."""
    rows = _with_season(distinct_rows(results), races).filter(
        F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
    return (rows.groupBy("race_year", "constructor_id")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count(F.when(F.col("position").isNull(), True)).alias("unclassified"),
                 F.count(F.when(F.col("position_text") == "R", True)).alias("by_text"))
            .withColumn("rate", F.col("unclassified") / F.col("entries")))


def constructor_reliability_by_circuit(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit and team: entries, how many ended unclassified and their share,
    beside the team's share at all circuits; ``excess`` is above 0 where the circuit
    is harder on the team than usual."""
    circuits = races.filter(F.col("circuit_id").isNotNull()).select("race_id", "circuit_id").dropDuplicates(["race_id"])
    rows = distinct_rows(results).filter(F.col("constructor_id").isNotNull()).join(circuits, "race_id")
    counts = rows.groupBy("circuit_id", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("position").isNull()).alias("unclassified"))
    team = Window.partitionBy("constructor_id")  # one row per circuit
    return (counts.withColumn("rate", F.col("unclassified") / F.col("entries"))
            .withColumn("team_rate", F.sum("unclassified").over(team) / F.sum("entries").over(team))
            .withColumn("excess", F.col("rate") - F.col("team_rate")))


def retirement_causes(raw_results: DataFrame, raw_races: DataFrame, raw_status: DataFrame) -> DataFrame:
    """Per season and cause: unclassified entries and their share of the season's.

    ``raw_results`` has the latest delivery of each race, the others are latest
    snapshots. Entries without a known cause are one group with a NULL cause.
    """
    seasons = (raw_races.filter(F.col("year").isNotNull()).select("raceId", F.col("year").alias("race_year"))
               .dropDuplicates(["raceId"]))
    causes = raw_status.select("statusId", F.col("status").alias("cause")).dropDuplicates(["statusId"])
    rows = distinct_rows(raw_results).filter(F.col("position").isNull())
    counts = (rows.join(seasons, "raceId").join(causes, "statusId", "left")
              .groupBy("race_year", "cause").agg(F.count(F.lit(1)).alias("retirements")))
    season = Window.partitionBy("race_year")  # one row per cause
    return counts.withColumn("share", F.col("retirements") / F.sum("retirements").over(season))


def points_streaks(results: DataFrame, race_dates: DataFrame) -> DataFrame:
    """Per driver: races entered and the longest run of consecutive scoring races.

    ``race_dates`` has race_id and date. A driver's races are ordered by date,
    then id; a race scores when the driver's points there sum above 0.

    A run ending at a scoring race covers everything after the driver's last
    non-scoring race before it. That last miss is found in two levels, so no
    task holds one driver's whole career (one driver is in almost every race):
    within one date's races of a driver (a window per driver and date), and
    across dates from one summary row per driver and date (a window whose size
    the calendar bounds).
    """
    rows = results.filter(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
    per_race = (rows.join(race_dates.dropDuplicates(["race_id"]), "race_id")
                .groupBy("driver_id", "race_id", "date")
                .agg((F.coalesce(F.sum("points"), F.lit(0.0)) > 0).alias("scored")))

    day = Window.partitionBy("driver_id", "date").orderBy("race_id")
    local = per_race.withColumn("i", F.row_number().over(day)).withColumn(
        "miss_before", F.max(F.when(~F.col("scored"), F.col("i"))).over(
            day.rowsBetween(Window.unboundedPreceding, -1)))

    days = local.groupBy("driver_id", "date").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(~F.col("scored"), F.col("i"))).alias("last_miss"))
    career = Window.partitionBy("driver_id").orderBy(F.col("date").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (days.withColumn("before", F.coalesce(F.sum("n").over(career), F.lit(0)))
               .withColumn("miss_earlier", F.coalesce(
                   F.max(F.col("before") + F.col("last_miss")).over(career), F.lit(0)))
               .select("driver_id", "date", "before", "miss_earlier"))

    lc, oc = local.alias("l"), offsets.alias("o")
    placed = lc.join(oc, (F.col("l.driver_id") == F.col("o.driver_id"))
                     & F.col("l.date").eqNullSafe(F.col("o.date"))).select(
        "l.driver_id", "l.race_id", "l.scored",
        (F.col("o.before") + F.col("l.i")).alias("x"),
        F.coalesce(F.col("o.before") + F.col("l.miss_before"), F.col("o.miss_earlier")).alias("last_miss"))

    # Races with the same last miss before them are one run and the miss that ends it.
    scored_race = F.when(F.col("scored"), F.col("race_id"))
    runs = placed.groupBy("driver_id", "last_miss").agg(
        F.count(F.lit(1)).alias("races"), F.count(scored_race).alias("length"),
        F.min_by("race_id", F.when(F.col("scored"), F.col("x"))).alias("start"))
    return runs.groupBy("driver_id").agg(
        F.sum("races").alias("races"), F.max("length").alias("longest_streak"),
        F.max_by("start", F.struct("length", -F.col("last_miss"))).alias("streak_start_race"))


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Per car and race: best valid qualifying lap in ms, gap to the fastest car,
    and place among the race's valid times."""
    rows = distinct_rows(qualifying)
    best = F.least(lap_time_ms(F.col("q1")), lap_time_ms(F.col("q2")), lap_time_ms(F.col("q3")))
    timed = rows.select("qualify_id", "race_id", "driver_id", best.alias("best_ms")).filter(
        F.col("best_ms").isNotNull())
    race = Window.partitionBy("race_id")
    return timed.select(
        "qualify_id", "race_id", "driver_id", "best_ms",
        (F.col("best_ms") - F.min("best_ms").over(race)).alias("gap_ms"),
        F.rank().over(race.orderBy("best_ms")).alias("grid_rank"),
    )
