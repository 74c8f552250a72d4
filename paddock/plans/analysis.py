"""Analyses of the reporting layer: race_results and the stored standings.

The functions take DataFrames and return a DataFrame; only ``open_sql_session`` reads a lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from paddock.operators.standings import DRIVER_KEYS, dominance, dominance_by_year, standings
from paddock.plans.lake import PRESENTATION, PRESENTATION_TABLES, Lake

DRIVER_STANDINGS_COLUMNS = ["driver_nationality", "driver_name", "team", "total_points", "wins", "rank",
                            "race_year"]


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a report for later SQL without storing it (replacing an older view)."""
    df.createOrReplaceTempView(name)
    return df


def season_driver_standings(driver_standings: DataFrame, year: int = 2020) -> DataFrame:
    """The stored driver standings of one season (seven columns, no audit column).

    The filter is on the table's partition column, so only that season's
    directory is read.
    """
    return driver_standings.filter(F.col("race_year") == F.lit(int(year))).select(*DRIVER_STANDINGS_COLUMNS)


def dominant_drivers(race_results: DataFrame, more_than: int = 50, for_view: bool = False) -> DataFrame:
    """Drivers (by display name) with more than ``more_than`` result rows, ranked by
    average points per row."""
    return dominance(race_results, "driver_name", more_than, "driver_rank", for_view)


def dominant_drivers_by_year(race_results: DataFrame, top: int = 10, more_than: int = 50) -> DataFrame:
    """Season-by-season measures of the drivers ranked ``top`` or better."""
    return dominance_by_year(race_results, "driver_name", top, more_than)


def season_team_points(race_results: DataFrame, year: int = 2018) -> DataFrame:
    """Total points of each team in one season, both cars counted."""
    return (race_results.filter(F.col("race_year") == F.lit(int(year)))
            .groupBy("team").agg(F.sum("points").alias("total_points")))


def dominant_teams(race_results: DataFrame, more_than: int = 100, for_view: bool = False) -> DataFrame:
    """Teams with more than ``more_than`` result rows, ranked by average points per car."""
    return dominance(race_results, "team", more_than, "team_rank", for_view)


def dominant_teams_by_year(race_results: DataFrame, top: int = 10, more_than: int = 100) -> DataFrame:
    """Season-by-season measures of the teams ranked ``top`` or better."""
    return dominance_by_year(race_results, "team", top, more_than)


def open_sql_session(lake: Lake) -> DataFrame:
    """Make the presentation layer the session's default database and name both
    dominance rankings as views over race_results. Returns name, kind and row_count
    of everything that SQL then reaches by bare name."""
    lake.create_layers()
    lake.use_layer(PRESENTATION)
    race_results = lake.read("race_results")
    register_view(dominant_drivers(race_results, for_view=True), "dominant_drivers")
    register_view(dominant_teams(race_results, for_view=True), "dominant_teams")
    kinds = {name: "table" for name in PRESENTATION_TABLES} | {"dominant_drivers": "view", "dominant_teams": "view"}
    return lake.spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS name, '{kind}' AS kind, count(*) AS row_count FROM {name}" for name, kind in kinds.items()))


def season_champions(driver_standings: DataFrame) -> DataFrame:
    """Every season's rank-1 driver standings rows, tied leaders included."""
    return (driver_standings.filter(F.col("rank") == 1)
            .select("race_year", "driver_nationality", "driver_name", "team", "total_points", "wins"))


def constructor_champions(constructor_standings: DataFrame) -> DataFrame:
    """Every season's rank-1 constructor standings rows, tied leaders included."""
    return (constructor_standings.filter(F.col("rank") == 1)
            .select("race_year", "team", "total_points", "wins"))


def race_winners(race_results: DataFrame) -> DataFrame:
    """Per race, each distinct (driver_name, team) classified first."""
    return (race_results.filter(F.col("position") == 1)
            .groupBy("race_id", "driver_name", "team")
            .agg(F.max("race_year").alias("race_year"), F.max("race_name").alias("race_name"),
                 F.max("circuit_location").alias("circuit_location"), F.max("points").alias("points"))
            .select("race_id", "race_year", "race_name", "circuit_location", "driver_name", "team", "points"))


def circuit_summary(race_results: DataFrame) -> DataFrame:
    """Per circuit location: races, seasons spanned, distinct winners and the most
    wins by one of them."""
    base = race_results.groupBy("circuit_location").agg(
        F.countDistinct("race_id").alias("races"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
    )
    wins = (race_results.filter((F.col("position") == 1) & F.col("driver_name").isNotNull())
            .groupBy("circuit_location", "driver_name").agg(F.countDistinct("race_id").alias("won")))
    winners = wins.groupBy("circuit_location").agg(
        F.count(F.lit(1)).alias("winners"), F.max("won").alias("top_winner_wins"))
    joined = base.alias("b").join(
        winners.alias("w"), F.col("b.circuit_location").eqNullSafe(F.col("w.circuit_location")), "left")
    return joined.select(
        "b.circuit_location", "races", "first_year", "last_year",
        F.coalesce("winners", F.lit(0)).alias("winners"),
        F.coalesce("top_winner_wins", F.lit(0)).alias("top_winner_wins"),
    )


def season_summary(race_results: DataFrame, driver_standings: DataFrame) -> DataFrame:
    """One line per season: races, drivers, teams, points and the leader's margin."""
    seasons = (race_results.filter(F.col("race_year").isNotNull()).groupBy("race_year").agg(
        F.countDistinct("race_id").alias("races"),
        F.countDistinct("driver_name").alias("drivers"),
        F.countDistinct("team").alias("teams"),
        F.sum("points").alias("points"),
    ))
    # The two greatest distinct totals of each season: a partial aggregate of
    # distinct values, then the top two per season from a tiny window.
    totals = driver_standings.filter(F.col("total_points").isNotNull()).select("race_year", "total_points").distinct()
    top2 = (totals.withColumn("_r", F.row_number().over(
        Window.partitionBy("race_year").orderBy(F.col("total_points").desc())))
        .filter(F.col("_r") <= 2)
        .groupBy("race_year").agg(
            F.max("total_points").alias("leader_points"),
            F.when(F.count(F.lit(1)) == 2, F.max("total_points") - F.min("total_points")).alias("margin")))
    return seasons.join(top2, "race_year", "left")


def season_points(race_results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Points per (season, driver_name, race_seq) that the name ran, and each season's
    races numbered by date (NULL last), then id."""
    rows = race_results.filter(F.col("race_year").isNotNull() & F.col("race_id").isNotNull())
    races = rows.groupBy("race_year", "race_id").agg(F.min("race_date").alias("race_date"))
    race_seq = races.withColumn("race_seq", F.row_number().over(
        Window.partitionBy("race_year").orderBy(F.col("race_date").asc_nulls_last(), "race_id")).cast("int"))
    per_race = (rows.join(race_seq.select("race_year", "race_id", "race_seq"), ["race_year", "race_id"])
                .groupBy("race_year", "driver_name", "race_seq")
                .agg(F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("race_points")))
    return per_race, race_seq.select("race_year", "race_seq", "race_id")


def season_rounds(race_results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The races of :func:`season_points`, and one row per
    (season, driver_name, race_seq) from the name's first race of the season on,
    with the name's points in that race (NULL when the name has no row there).

    Each name's first race is expanded over the season's later races with a
    generator, one output row per name and race, which the running standings
    need anyway.
    """
    per_race, race_seq = season_points(race_results)
    season_len = race_seq.groupBy("race_year").agg(F.max("race_seq").alias("season_races"))
    first = per_race.groupBy("race_year", "driver_name").agg(F.min("race_seq").alias("first_seq"))
    grid = (first.join(season_len, "race_year")
            .select("race_year", "driver_name",
                    F.explode(F.sequence(F.col("first_seq"), F.col("season_races"))).alias("race_seq")))
    filled = grid.alias("g").join(
        per_race.alias("p"),
        (F.col("g.race_year") == F.col("p.race_year")) & F.col("g.driver_name").eqNullSafe(F.col("p.driver_name"))
        & (F.col("g.race_seq") == F.col("p.race_seq")), "left",
    ).select("g.race_year", "g.driver_name", F.col("g.race_seq").cast("int").alias("race_seq"), "p.race_points")
    return filled, race_seq


def cumulative_standings_by_round(race_results: DataFrame) -> DataFrame:
    """The championship table after every race of each season: running points,
    races run and running rank (ties share) per driver name."""
    filled, race_ids = season_rounds(race_results)
    running = Window.partitionBy("race_year", "driver_name").orderBy("race_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = filled.select(
        "race_year", "driver_name", "race_seq",
        F.sum(F.coalesce("race_points", F.lit(0.0))).over(running).alias("points_after"),
        F.count("race_points").over(running).alias("races_run"),
    )
    order = Window.partitionBy("race_year", "race_seq").orderBy(F.col("points_after").desc())
    return (totals.withColumn("rank_after", F.rank().over(order)).join(race_ids, ["race_year", "race_seq"])
            .select("race_year", "race_seq", "race_id", "driver_name", "points_after", "races_run", "rank_after"))


FORM_WINDOW = 5


def driver_form_by_round(race_results: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Form after every race of each season: per driver name, the points scored
    in the season's last ``window`` races up to and including that race (races
    without a row of the name count 0) and how many of them the name ran."""
    per_race, race_ids = season_points(race_results)
    form = form_spans(per_race, race_ids.groupBy("race_year").agg(F.max("race_seq").alias("season_races")), window)
    rounds = form.select("race_year", "driver_name", "form_points", "races_in_window",
                         F.explode(F.sequence("from_seq", "to_seq")).alias("race_seq"))
    # One small row per race goes to every task, so that the many rounds of the names stay where they are made.
    return (rounds.join(F.broadcast(race_ids), ["race_year", "race_seq"])
            .select("race_year", "race_seq", "race_id", "driver_name", "form_points", "races_in_window"))


def form_spans(per_race: DataFrame, season_length: DataFrame, window: int) -> DataFrame:
    """Spans of races (``from_seq`` to ``to_seq``) over which a name's form stays the same.

    Form changes only when the name runs and when a run leaves the window, so there are at
    most two spans per run, however long the season is.
    """
    name = ["race_year", "driver_name"]
    run = F.struct("race_seq", "race_points")
    leaves = F.struct((F.col("race_seq") + window).alias("race_seq"), F.lit(None).cast("double").alias("race_points"))
    changes = (per_race.join(season_length, "race_year").select(*name, "season_races", F.inline(F.array(run, leaves)))
               .filter(F.col("race_seq") <= F.col("season_races"))
               .groupBy(*name, "season_races", "race_seq").agg(F.max("race_points").alias("race_points")))
    in_order = Window.partitionBy(*name).orderBy("race_seq")
    recent = in_order.rangeBetween(-(window - 1), Window.currentRow)
    return changes.select(
        *name, F.col("race_seq").alias("from_seq"),
        F.coalesce(F.lead("race_seq").over(in_order) - 1, "season_races").alias("to_seq"),
        F.sum(F.coalesce("race_points", F.lit(0.0))).over(recent).alias("form_points"),
        F.count("race_points").over(recent).alias("races_in_window"),
    )


def standings_drift(stored: DataFrame, fresh_rows: DataFrame) -> DataFrame:
    """Per season: stored vs freshly computed driver standings row counts, and the
    rows (seven columns, NULLs equal, as multisets) present on one side only."""
    fresh = standings(fresh_rows, DRIVER_KEYS).select(*DRIVER_STANDINGS_COLUMNS)
    sides = (stored.select(*DRIVER_STANDINGS_COLUMNS, F.lit(1).alias("stored"))
             .unionByName(fresh.withColumn("stored", F.lit(0))))
    rows = sides.groupBy(*DRIVER_STANDINGS_COLUMNS).agg(
        F.sum("stored").alias("stored_rows"), F.sum(1 - F.col("stored")).alias("fresh_rows"))
    return (rows.groupBy("race_year")
            .agg(F.sum("stored_rows").alias("stored_rows"), F.sum("fresh_rows").alias("fresh_rows"),
                 F.sum(F.abs(F.col("stored_rows") - F.col("fresh_rows"))).alias("differing_rows"))
            .withColumn("stale", F.col("differing_rows") > 0))


def reconcile_race_results(results: DataFrame, race_results: DataFrame) -> DataFrame:
    """Per race: stored result rows vs reporting rows, and whether the reporting
    join lost or multiplied rows."""
    a = results.groupBy("race_id").agg(F.count(F.lit(1)).alias("result_rows"))
    b = race_results.groupBy("race_id").agg(F.count(F.lit(1)).alias("report_rows"))
    joined = a.alias("a").join(b.alias("b"), F.col("a.race_id").eqNullSafe(F.col("b.race_id")), "full")
    res = F.coalesce("result_rows", F.lit(0))
    rep = F.coalesce("report_rows", F.lit(0))
    return joined.select(
        F.coalesce("a.race_id", "b.race_id").alias("race_id"),
        res.alias("result_rows"), rep.alias("report_rows"),
        F.when(res == rep, "equal").when(rep < res, "lost").otherwise("multiplied").alias("status"),
    )
