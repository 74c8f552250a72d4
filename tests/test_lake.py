"""Partition replacement and catalog registration."""

import uuid

import pytest
from pyspark.sql import functions as F

from paddock.plans.lake import Lake


def _lake(spark, root):
    tag = uuid.uuid4().hex[:8]
    return Lake(spark, f"{root}/processed", f"{root}/presentation", f"p_{tag}", f"q_{tag}")


def _laps(spark, rows, file_date):
    df = spark.createDataFrame(rows, "race_id bigint, driver_id bigint, lap int")
    return df.select("driver_id", "lap", F.lit(None).cast("int").alias("position"),
                     F.lit("1:40.000").alias("time"), F.lit(100000).alias("milliseconds"),
                     F.lit(" ").alias("data_source"), F.lit(file_date).alias("file_date"),
                     F.current_timestamp().alias("ingestion_date"), "race_id")


def test_replace_partitions_keeps_other_races(spark, scratch):
    lake = _lake(spark, scratch)
    lake.create_layers()
    lake.replace_partitions(_laps(spark, [(1, 1, 1), (1, 1, 2), (2, 1, 1), (None, 9, 1)], "2021-03-21"), "lap_times")
    lake.replace_partitions(_laps(spark, [(2, 5, 1)], "2021-03-28"), "lap_times")
    rows = lake.read("lap_times").collect()
    assert sorted((r.race_id or 0, r.driver_id, r.file_date) for r in rows) == [
        (0, 9, "2021-03-21"), (1, 1, "2021-03-21"), (1, 1, "2021-03-21"), (2, 5, "2021-03-28")]
    # An empty input changes nothing.
    lake.replace_partitions(_laps(spark, [], "2021-04-04"), "lap_times")
    assert lake.read("lap_times").count() == 4


def test_registered_table_sees_partitions(spark, scratch):
    lake = _lake(spark, scratch)
    lake.create_layers()
    lake.replace_partitions(_laps(spark, [(1, 1, 1), (2, 1, 1)], "2021-03-21"), "lap_times")
    lake.register("lap_times")
    assert spark.sql(f"SELECT count(*) AS n FROM {lake.qualified('lap_times')}").first().n == 2
    lake.replace_partitions(_laps(spark, [(3, 1, 1)], "2021-03-28"), "lap_times")
    lake.register("lap_times")
    assert spark.sql(f"SELECT count(*) AS n FROM {lake.qualified('lap_times')}").first().n == 3
    counts = {(r.layer, r.table_name): r.row_count for r in lake.registered_counts().collect()}
    assert counts == {("processed", "lap_times"): 3}


def test_reset_empties_a_filled_lake_in_both_overwrite_modes(spark, scratch):
    for mode in ("static", "dynamic"):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        try:
            lake = _lake(spark, f"{scratch}/{mode}")
            lake.create_layers()
            lake.replace_partitions(_laps(spark, [(1, 1, 1), (None, 1, 1)], "2021-03-21"), "lap_times")
            lake.register("lap_times")
            assert lake.read("lap_times").count() == 2
            lake.reset()
            assert lake.read("lap_times").count() == 0
            lake.replace_partitions(_laps(spark, [(2, 1, 1), (None, 1, 1)], "2021-03-28"), "lap_times")
            assert lake.read("lap_times").count() == 2
        finally:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_missing_dimension_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        _lake(spark, scratch).read("drivers")


def test_default_database_follows_the_layer(spark, scratch):
    lake, before = _lake(spark, scratch), spark.catalog.currentDatabase()
    lake.create_layers()
    lake.replace_partitions(_laps(spark, [(1, 1, 1)], "2021-03-21"), "lap_times")
    lake.register("lap_times")
    try:
        lake.use_layer("processed")
        assert spark.sql("SELECT count(*) AS n FROM lap_times").first().n == 1
    finally:
        spark.catalog.setCurrentDatabase(before)
