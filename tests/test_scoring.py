"""Scores that no plain SQL states, against small made-up seasons and direct computation."""

import pytest

from paddock import jobs
from paddock.plans.scoring import driver_dominance_network


def dominance_by_hand(races, steps=500):
    """The scores' definition, iterated over all pairs."""
    drivers = sorted({d for race in races for d in race})
    wins = {(a, b): sum(a in r and b in r and r[a] < r[b] for r in races) for a in drivers for b in drivers}
    lost = {b: sum(wins[a, b] for a in drivers) for b in drivers}
    score = dict.fromkeys(drivers, 1 / len(drivers))
    for _ in range(steps):
        free = sum(score[d] for d in drivers if not lost[d])
        score = {a: 0.15 / len(drivers) + 0.85 * (sum(score[b] * wins[a, b] / lost[b] for b in drivers if lost[b]) + free / len(drivers))
                 for a in drivers}
    return {a: (sum(wins[a, b] for b in drivers), lost[a], score[a]) for a in drivers}


def test_dominance_network_equals_its_definition(spark):
    # Made-up races: driver -> place, with a tie, an unbeaten driver and a lone starter.
    races = [{1: 1, 2: 2, 3: 3}, {2: 1, 3: 1, 4: 5}, {5: 1, 1: 2, 4: 3}, {6: 1}]
    rows = [(i, d, p) for i, race in enumerate(races) for d, p in race.items()]
    rows += [(0, 3, 9), (1, 7, None), (None, 2, 1), (2, None, 1), (0, 1, 1)]
    got = driver_dominance_network(spark.createDataFrame(rows, "race_id long, driver_id long, position int")).collect()
    expected = dominance_by_hand(races)
    assert {r.driver_id for r in got} == set(expected)
    for r in got:
        beaten, lost, score = expected[r.driver_id]
        assert (r.beaten, r.lost) == (beaten, lost)
        assert r.score == pytest.approx(score, rel=1e-3)


def test_dominance_network_without_places_is_empty(spark):
    assert driver_dominance_network(spark.createDataFrame([(1, 1, None)], "race_id long, driver_id long, position int")).isEmpty()


def test_sql_session_reaches_reports_by_bare_name(spark, data_dir):
    before = spark.catalog.currentDatabase()
    try:
        for _ in range(2):
            found = {r.name: (r.kind, r.row_count) for r in jobs.sql_analysis_session(spark, f"{data_dir}/sf0.001").collect()}
        assert found["race_results"] == ("table", jobs.race_results(spark, f"{data_dir}/sf0.001").count())
        assert found["dominant_teams"] == ("view", jobs.dominant_teams(spark, f"{data_dir}/sf0.001").count())
        assert len(found) == 5
    finally:
        spark.catalog.setCurrentDatabase(before)
