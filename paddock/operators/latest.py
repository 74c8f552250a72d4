"""Views over deliveries: the latest delivery of each race, distinct rows, and the
reporting table as of a delivery, computed straight from raw feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, race_start


def latest_delivery_rows(raw: DataFrame, key: str = "raceId") -> DataFrame:
    """Per ``key`` value (NULL counts as one value), the rows of the latest
    delivery that contains it: what partition replacement leaves in a fact table.

    The latest delivery of each key is joined back NULL-safely, so no race, however large,
    is sorted in a window. It is picked from the distinct pairs of key and delivery, which
    are hashed: for the maximum of a text Spark would sort every row.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col("file_date").desc())
    brought = raw.select(key, "file_date").distinct()
    latest = (brought.withColumn("_n", F.row_number().over(newest_first)).filter("_n = 1")
              .select(key, F.col("file_date").alias("_latest")))
    joined = raw.alias("_r").join(latest.alias("_m"), F.col(f"_r.{key}").eqNullSafe(F.col(f"_m.{key}")))
    return joined.filter(F.col("_r.file_date") == F.col("_m._latest")).select("_r.*")


def distinct_rows(df: DataFrame, ignore: Sequence[str] = ("ingestion_date",)) -> DataFrame:
    """Rows identical in every column (NULLs equal) counted once; ``ignore``d
    columns (load times) do not make rows different."""
    cols = [c for c in df.columns if c not in ignore]
    return df.dropDuplicates(cols)


def distinct_clustered(df: DataFrame, cluster_by: Sequence[str],
                       ignore: Sequence[str] = ("ingestion_date",)) -> DataFrame:
    """:func:`distinct_rows`, after hash-clustering on ``cluster_by``.

    When the next step groups or windows by a superset of ``cluster_by`` (for
    example per race and car), Spark reuses this one exchange for the
    de-duplication and for that step instead of shuffling twice.
    """
    return distinct_rows(df.repartition(*cluster_by), ignore)


def report_join_per_delivery(results: DataFrame, races: DataFrame, circuits: DataFrame,
                             drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Raw result rows joined to the dimension snapshots of their own delivery.

    This is the output of the reporting join run for each delivery, for every
    delivery at once. Inputs are raw feeds with ``file_date``; rows without a
    match are dropped and repeated dimension keys repeat rows.
    """
    r = races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
                     F.col("name").alias("race_name"),
                     race_start(F.col("date"), F.col("time")).alias("race_date"), "circuitId", "file_date")
    c = circuits.select("circuitId", F.col("location").alias("circuit_location"), "file_date")
    d = drivers.select(F.col("driverId").alias("driver_id"),
                       full_name(F.col("name.forename"), F.col("name.surname")).alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"), "file_date")
    k = constructors.select(F.col("constructorId").alias("constructor_id"), F.col("name").alias("team"),
                            "file_date")
    facts = results.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                           F.col("constructorId").alias("constructor_id"), "grid",
                           F.col("fastestLap").alias("fastest_lap"), "points", "position", "file_date")
    joined = (facts.join(r, ["race_id", "file_date"])
              .join(c, ["circuitId", "file_date"])
              .join(d, ["driver_id", "file_date"])
              .join(k, ["constructor_id", "file_date"]))
    return joined.select(
        "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
        "driver_nationality", "team", "grid", "fastest_lap", "points", "position", "file_date", "race_id",
    )


def reporting_as_of(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                    constructors: DataFrame, file_date: str | None = None) -> DataFrame:
    """The reporting table that incremental loads of the deliveries up to
    ``file_date`` (all when None) leave behind, from raw feeds alone.

    Each delivery's run writes its join output and replaces the races it
    outputs, so a race keeps the output of the latest delivery whose join
    produced rows for it. A race whose re-delivered rows all fail the join keeps
    its earlier rows.
    """
    if file_date is not None:
        results, races, circuits, drivers, constructors = (
            df.filter(F.col("file_date") <= F.lit(file_date))
            for df in (results, races, circuits, drivers, constructors)
        )
    joined = report_join_per_delivery(results, races, circuits, drivers, constructors)
    return latest_delivery_rows(joined, "race_id")
