"""Reporting layer: the race_results star join and the two season standings.

Both are incremental. ``refresh_race_results`` joins only the delivery's result
rows and replaces only the races it outputs. ``refresh_standings`` recomputes
whole seasons, but only those the delivery touched: one new race can change
every rank of its season, so a season is always aggregated over all its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.standings import DRIVER_KEYS, TEAM_KEYS, standings
from paddock.plans.lake import Lake
from paddock.sources.raw import check_file_date


def dimension_views(races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                    constructors: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Project the snapshots to the reporting columns before joining, so no two
    inputs share a column name and scans read only what the join needs."""
    race_circuit = (
        races.select("race_id", "race_year", F.col("name").alias("race_name"),
                     F.col("race_timestamp").alias("race_date"), "circuit_id")
        .join(circuits.select("circuit_id", F.col("location").alias("circuit_location")), "circuit_id")
        .drop("circuit_id")
    )
    driver = drivers.select("driver_id", F.col("name").alias("driver_name"),
                            F.col("number").alias("driver_number"),
                            F.col("nationality").alias("driver_nationality"))
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    return race_circuit, driver, team


def report_rows(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                constructors: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Inner-join results to their race (and its circuit), driver and team.

    Rows without a match in any snapshot are dropped; a key present twice in a
    snapshot repeats the row. The join strategy (broadcast or sort-merge) is left
    to the optimizer and adaptive execution, which know the actual sizes.
    """
    race_circuit, driver, team = dimension_views(races, circuits, drivers, constructors)
    facts = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                           "points", "position", "file_date")
    joined = facts.join(race_circuit, "race_id").join(driver, "driver_id").join(team, "constructor_id")
    return joined.select(
        "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
        "driver_nationality", "team", "grid", "fastest_lap", "points", "position", "file_date",
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("ingestion_date"),
        "race_id",
    )


def refresh_race_results(lake: Lake, file_date: str, loaded_at: Column | None = None, races: list | None = None,
                         snapshots: dict[str, DataFrame] | None = None) -> list:
    """Join delivery ``file_date``'s results to the current snapshots, replace the races
    that this gives in race_results, and return them.

    ``races`` are those that the delivery brought, as its ingestion returned them: only
    their partitions are read. Without them the whole results table is searched. For a
    delivery older than the stored dimensions, ``snapshots`` holds its own by table name.
    """
    check_file_date(file_date)
    results = lake.read_partitions("results", races).filter(F.col("file_date") == F.lit(file_date))
    dimensions = [snapshots[name] if snapshots else lake.read(name) for name in ("races", "circuits", "drivers", "constructors")]
    rows = report_rows(results, *dimensions, loaded_at)
    written = lake.replace_partitions(rows, "race_results")
    lake.register("race_results")
    return written


def touched_seasons(race_results: DataFrame, file_date: str) -> list[int]:
    """Distinct non-NULL seasons among the reporting rows of one delivery; at most one value
    per season, a number that does not grow with the data."""
    seasons = (race_results.filter(F.col("file_date") == F.lit(file_date))
               .select("race_year").where(F.col("race_year").isNotNull()).distinct())
    return sorted(row.race_year for row in seasons.collect())


def season_rows(race_results: DataFrame, seasons: list[int]) -> DataFrame:
    """All reporting rows of the given seasons. The filter reaches the files, whose
    statistics tell those of other seasons apart."""
    return race_results.filter(F.col("race_year").isin(seasons))


def driver_standings_rows(rows: DataFrame) -> DataFrame:
    return standings(rows, DRIVER_KEYS)


def constructor_standings_rows(rows: DataFrame) -> DataFrame:
    return standings(rows, TEAM_KEYS)


def refresh_standings(lake: Lake, file_date: str, loaded_at: Column | None = None, races: list | None = None) -> None:
    """Recompute driver and constructor standings of the seasons ``file_date`` touched.
    ``races`` are those that it changed in race_results, if known."""
    check_file_date(file_date)
    rebuild_standings(lake, touched_seasons(lake.read_partitions("race_results", races), file_date), loaded_at)


def rebuild_standings(lake: Lake, seasons: list[int], loaded_at: Column | None = None, race_results: DataFrame | None = None) -> None:
    """Recompute both standings of these seasons from all their reporting rows: those of the
    stored table, or of ``race_results`` if given."""
    # Both standings aggregate the same season rows: keep them cached for the
    # two writes (a cache, so a lost executor's blocks are recomputed). One task per core
    # sums up the cached parts: one per part would each write a piece for every task of the
    # next stage, tens of thousands of tiny files for a few thousand groups.
    rows = season_rows(lake.read("race_results") if race_results is None else race_results, seasons).select(
        "race_year", "driver_nationality", "driver_name", "team", "points", "position").persist()
    try:
        stamp = loaded_at if loaded_at is not None else F.current_timestamp()
        parts = rows.coalesce(lake.spark.sparkContext.defaultParallelism)
        for table, build in (("driver_standings", driver_standings_rows),
                             ("constructor_standings", constructor_standings_rows)):
            written = lake.replace_partitions(build(parts).withColumn("ingestion_date", stamp), table)
            lake.register(table)
            lake.empty_partitions(table, sorted(set(seasons) - set(written)))
    finally:
        rows.unpersist()


def rebuild_race_results(read: Callable[[str], DataFrame], loaded_at: Column | None = None) -> DataFrame:
    """All results joined to the current (latest) snapshots, to replace the whole reporting
    table, so renamed drivers and teams show in every season. ``read`` gives a processed
    table by name, such as a lake's ``read``."""
    return report_rows(*[read(table) for table in ("results", "races", "circuits", "drivers", "constructors")], loaded_at)
