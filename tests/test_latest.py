"""The latest delivery of each race, over rows made up for the test."""

from paddock.operators.latest import latest_delivery_rows


def test_latest_delivery_is_found_without_sorting_all_rows(spark):
    raw = spark.createDataFrame([(1, "a", "2021-03-21"), (1, "b", "2021-03-28"), (1, "b", "2021-03-28"), (2, "c", "2021-03-21"),
                                 (None, "d", "2021-03-21"), (None, "e", "2021-04-18"), (3, "f", None)], "raceId long, x string, file_date string")
    latest = latest_delivery_rows(raw)
    assert sorted(r.x for r in latest.collect()) == ["b", "b", "c", "e"]
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
