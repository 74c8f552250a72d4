"""Form over the last races of a season, over results made up for the test."""

import datetime

from paddock.plans import analysis

RACES = 30
RUNS = {"Ada Ash": {1: 25.0, 2: 18.0, 4: 0.5, 12: 10.0, 30: 1.0}, "Bo Birch": {3: 8.0}, None: {28: 2.0, 29: None},
        "Cy Cedar": {seq: float(seq) for seq in range(1, RACES + 1)}}


def _results(spark):
    start = datetime.datetime(2020, 1, 1)
    rows = [(2020, 100 + seq, start + datetime.timedelta(days=seq), name, points) for name, runs in RUNS.items() for seq, points in runs.items()]
    return spark.createDataFrame(rows, "race_year int, race_id long, race_date timestamp, driver_name string, points float")


def test_form_has_every_race_since_the_first_of_each_name(spark):
    expected = set()
    for name, runs in RUNS.items():
        for seq in range(min(runs), RACES + 1):
            recent = [runs[s] or 0.0 for s in range(seq - 4, seq + 1) if s in runs]
            expected.add((2020, seq, 100 + seq, name, sum(recent), len(recent)))
    rows = [tuple(r) for r in analysis.driver_form_by_round(_results(spark)).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_form_is_computed_once_per_change_not_per_race(spark):
    per_race, races = analysis.season_points(_results(spark))
    length = races.groupBy("race_year").agg({"race_seq": "max"}).toDF("race_year", "season_races")
    spans = analysis.form_spans(per_race, length, 5).filter("driver_name = 'Bo Birch'").collect()
    assert sorted((r.from_seq, r.to_seq, r.form_points, r.races_in_window) for r in spans) == [(3, 7, 8.0, 1), (8, 30, 0.0, 0)]
