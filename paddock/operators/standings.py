"""Standings and dominance: the aggregates the reporting layer is built from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ranking import competition_rank, rank_window, top_ranked

DRIVER_KEYS = ("race_year", "driver_nationality", "driver_name", "team")
TEAM_KEYS = ("race_year", "team")


def points_and_wins(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: total_points (sum, NULL only if all are NULL) and wins (rows with
    position 1, 0 when none). NULL keys form their own groups."""
    return rows.groupBy(*keys).agg(
        F.sum("points").alias("total_points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
    )


def standings(rows: DataFrame, keys: Sequence[str] = DRIVER_KEYS) -> DataFrame:
    """Season standings over reporting rows: groups by ``keys`` (the first is the
    season), rank by points then wins within the season, ties sharing a rank.

    Rows with a NULL season are left out.
    """
    season, *_ = keys
    grouped = points_and_wins(rows.filter(F.col(season).isNotNull()), keys)
    order = Window.partitionBy(season).orderBy(F.col("total_points").desc_nulls_last(), F.col("wins").desc())
    return grouped.withColumn("rank", F.rank().over(order))


def career_measures(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """total_races (all rows), total_points (sum) and avg_points (mean of non-NULL)."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("points").alias("total_points"),
        F.avg("points").alias("avg_points"),
    )


def dominance(rows: DataFrame, key: str, more_than: int, rank_col: str, for_view: bool = False) -> DataFrame:
    """All-time ranking of ``key`` by average points per row, among groups with more
    than ``more_than`` rows; presented by average descending.

    ``for_view`` gives a plan that stores nothing, so that a view defined by it follows its
    table. It ranks the groups, one row each, in a single window."""
    kept = career_measures(rows, [key]).filter(F.col("total_races") > F.lit(more_than))
    if for_view:
        return kept.withColumn(rank_col, F.rank().over(rank_window(["avg_points"]))).orderBy(F.col("avg_points").desc())
    return competition_rank(kept, ["avg_points"], rank_col=rank_col).orderBy(F.col("avg_points").desc())


def dominance_by_year(rows: DataFrame, key: str, top: int, more_than: int) -> DataFrame:
    """Per (race_year, key) measures for the keys ranked ``top`` or better by
    :func:`dominance`; ties can admit more than ``top`` keys, NULL never."""
    kept = career_measures(rows, [key]).filter(F.col("total_races") > F.lit(more_than))
    leaders = top_ranked(kept, ["avg_points"], top).select(key)
    chosen = rows.join(leaders, key, "left_semi")
    return career_measures(chosen, ["race_year", key]).orderBy(
        F.col("race_year").asc_nulls_first(), F.col("avg_points").desc()
    )
