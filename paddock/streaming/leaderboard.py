"""A live race leaderboard from the lap-chart stream.

A streaming aggregation per (race, car) keeps, in Spark's state store, the
latest lap with its running position and the set of (lap, time) pairs seen,
which one race bounds (a car drives a few dozen laps). Every trigger emits the
cars whose rows changed (update mode); a handler merges them into a stored
table, so the table always holds every car's latest line. The table is partitioned
by a hash of the race: a race has a line per car, too few for a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.plans.lake import path_exists
from paddock.streaming.deliveries import read_landed

LEADERBOARD_SCHEMA = "race_id bigint, driver_id bigint, last_lap int, position int, laps_seen bigint, elapsed_ms bigint"
PARTS = 64


def leaderboard_state(laps: DataFrame) -> DataFrame:
    """Per (race_id, driver_id): the greatest lap with its position, and the distinct (lap, ms) pairs.

    The position kept for the latest lap is the least non-NULL position among
    that lap's rows (NULL only if all are NULL): the maximum of
    (lap, position is known, -position).
    """
    latest = F.max(F.struct(
        F.col("lap").alias("lap"),
        F.col("position").isNotNull().alias("known"),
        (-F.col("position")).alias("neg_position"),
    ))
    return (laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
            .agg(latest.alias("_latest"),
                 F.collect_set(F.struct(F.col("lap").alias("lap"),
                                        F.col("milliseconds").alias("ms"))).alias("_laps")))


def _sum_over_distinct_laps(pairs: Column) -> Column:
    """Sum of ms over distinct laps (NULL ms as 0), counting each lap once."""
    ordered = F.array_sort(pairs)
    init = F.struct(F.lit(-2147483648).alias("lap"), F.lit(0).cast("bigint").alias("total"))
    folded = F.aggregate(
        ordered, init,
        lambda acc, x: F.when(x["lap"] == acc["lap"], acc).otherwise(
            F.struct(x["lap"].alias("lap"),
                     (acc["total"] + F.coalesce(x["ms"].cast("bigint"), F.lit(0))).alias("total"))),
    )
    return folded["total"]


def leaderboard_rows(state: DataFrame) -> DataFrame:
    """Leaderboard lines from :func:`leaderboard_state`."""
    return state.select(
        "race_id", "driver_id",
        F.col("_latest.lap").alias("last_lap"),
        (-F.col("_latest.neg_position")).cast("int").alias("position"),
        F.size(F.array_distinct(F.transform("_laps", lambda x: x["lap"]))).cast("bigint").alias("laps_seen"),
        _sum_over_distinct_laps(F.col("_laps")).alias("elapsed_ms"),
    )


def lap_leaderboard(laps: DataFrame) -> DataFrame:
    """The leaderboard over a bounded set of lap rows (the same logic, batch mode)."""
    return leaderboard_rows(leaderboard_state(laps))


def merge_into(path: str, spark: SparkSession):
    """A handler that merges changed leaderboard lines into the table at ``path``.

    Changed lines replace the stored lines of the same cars; other cars of the
    same parts are kept. The merged parts are checkpointed (written to the
    shared checkpoint folder) before they overwrite their partitions, so the
    write never reads the files it replaces.
    """
    def handle(changed: DataFrame, batch_id: int) -> None:
        part = F.pmod(F.xxhash64("race_id"), F.lit(PARTS)).cast("int")
        rows = leaderboard_rows(changed).withColumn("part", part).persist()
        merged = rows
        if path_exists(spark, path):
            touched = [row.part for row in rows.select("part").distinct().collect()]  # at most PARTS numbers
            stored = spark.read.schema(f"{LEADERBOARD_SCHEMA}, part int").parquet(path).filter(F.col("part").isin(touched)).alias("s")
            same_car = (F.col("s.race_id").eqNullSafe(F.col("c.race_id"))) & (F.col("s.driver_id").eqNullSafe(F.col("c.driver_id")))
            kept = stored.join(rows.select("race_id", "driver_id").alias("c"), same_car, "left_anti")
            merged = kept.unionByName(rows).checkpoint(eager=True)
        (merged.repartition("part").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))
        rows.unpersist()

    return handle


def start_leaderboard_stream(spark: SparkSession, landing_dir: str, table_path: str,
                             checkpoint_dir: str) -> StreamingQuery:
    """Start the leaderboard: consume landed lap rows and keep the table at ``table_path`` current."""
    # Repeated rows need no de-duplication: the state keeps a set of (lap, ms)
    # pairs and a maximum, and both ignore repeats.
    laps = read_landed(spark, "lap_times", landing_dir)
    return (leaderboard_state(laps).writeStream.outputMode("update")
            .foreachBatch(merge_into(table_path, spark))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start())


def read_leaderboard(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored leaderboard, with race_id back in front."""
    return spark.read.schema(LEADERBOARD_SCHEMA).parquet(table_path).select(
        "race_id", "driver_id", "last_lap", "position", "laps_seen", "elapsed_ms")

