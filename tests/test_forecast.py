"""The podium forecast beats a constant one and never looks ahead."""

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans.forecast import podium_forecast


@pytest.mark.parametrize("archive", ["sf0.001", "odd"])
def test_beats_the_constant_forecast(spark, data_dir, archive):
    path = f"{data_dir}/{archive}"
    results, races = (jobs.loaded_lake(spark, path).read(t) for t in ("results", "races"))
    every = {(r.race_id, r.driver_id): r for r in podium_forecast(results, races, 0).collect()}
    rows = jobs.podium_forecast(spark, path).collect()
    assert len({(r.race_id, r.driver_id) for r in rows}) == len(rows) > 0
    constant = squared = 0.0
    for row in rows:
        past = [r.podium for r in every.values() if r.race_year < row.race_year]
        constant += (sum(past) / len(past) - row.podium) ** 2
        squared += (row.podium_chance - row.podium) ** 2
        assert 0 <= row.podium_chance <= 1
    assert squared <= 0.8 * constant


def test_later_results_change_nothing(spark, data_dir):
    lake = jobs.loaded_lake(spark, f"{data_dir}/sf0.001")
    results, races = lake.read("results"), lake.read("races")
    late = [r.race_id for r in races.where("race_year >= 2018").collect()]
    changed = results.withColumn("position", F.when(F.col("race_id").isin(late), 21 - F.col("position")).otherwise(F.col("position")))

    def chances(rows, year):
        return {(r.race_id, r.driver_id): round(r.podium_chance, 12) for r in podium_forecast(rows, races).where(f"race_year <= {year}").collect()}

    assert chances(results, 2018) == chances(changed, 2018)
    assert chances(results, 2021) != chances(changed, 2021)


def test_first_season_and_no_rows(spark):
    results = spark.createDataFrame([(1, 7, 1, 1), (1, 8, None, None), (1, None, 3, 3), (None, 7, 1, 1)], "race_id long, driver_id long, grid int, position int")
    races = spark.createDataFrame([(1, 2020), (2, None)], "race_id long, race_year int")
    assert sorted(tuple(r) for r in podium_forecast(results, races).collect()) == [(1, 7, 2020, True, 0.5), (1, 8, 2020, False, 0.5)]
    assert podium_forecast(results.limit(0), races).count() == 0
