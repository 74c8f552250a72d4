"""Title chances against all possible ends of the season, and skills against a direct solution."""

from itertools import product

import numpy as np
import pytest

from paddock import jobs
from paddock.plans.championship import title_chances
from paddock.plans.driver_skill import driver_skill, result_shares

RESULTS = "race_id long, driver_id long, constructor_id long, position int, points float"
RACES = "race_id long, race_year int"


def exact_chances(held, to_come):
    """Chances per driver from every way in which the races to come can repeat held ones."""
    drivers = sorted({d for race in held for d in race})
    first, top3 = dict.fromkeys(drivers, 0), dict.fromkeys(drivers, 0)
    ends = list(product(held, repeat=to_come))
    for end in ends:
        total = {d: tuple(np.sum([race.get(d, (0, 0)) for race in [*held, *end]], axis=0)) for d in drivers}
        for d in drivers:
            ahead = sum(other > total[d] for other in total.values())
            first[d] += ahead == 0
            top3[d] += ahead < 3
    return {d: (first[d] / len(ends), top3[d] / len(ends)) for d in drivers}


@pytest.mark.parametrize("to_come", [0, 1, 4])
def test_chances_match_all_ends_of_a_season(spark, to_come):
    # Made-up season: driver 5 has no points, 6 only NULL points, race 3 is close, one row is repeated.
    rows = [(1, 1, 1, 1, 25.0), (1, 2, 1, 2, 18.0), (1, 3, 2, 3, 15.0), (1, 4, 2, 4, 12.5), (1, 5, 3, None, 0.0),
            (2, 2, 1, 1, 25.0), (2, 1, 1, 2, 18.0), (2, 4, 2, 3, 15.0), (2, 6, 2, None, None),
            (3, 3, 1, 1, 25.0), (3, 4, 1, 2, 18.0), (3, 4, 1, 2, 18.0), (3, None, 1, 3, 15.0), (9, 1, 1, 1, 25.0), (None, 1, 1, 1, 25.0)]
    held = [{d: (p or 0, int(pos == 1)) for r, d, _, pos, p in rows if r == race and d} for race in (1, 2, 3)]
    races = spark.createDataFrame([(i, 2021) for i in range(1, 4)] + [(20 + i, 2021) for i in range(to_come)] + [(9, 2020)], RACES)
    got = {r.driver_id: r for r in title_chances(spark.createDataFrame(rows, RESULTS), races, 2021).collect()}
    exact = exact_chances(held, to_come)
    assert got.keys() == exact.keys()
    for driver, (title, top3) in exact.items():
        assert got[driver].title_chance == pytest.approx(title, abs=0.02 if to_come else 0)
        assert got[driver].top3_chance == pytest.approx(top3, abs=0.02 if to_come else 0)
    assert (got[4].points, got[4].wins, got[6].points, got[2].wins) == (45.5, 0, 0.0, 1)


def test_season_without_results_has_no_chances(spark):
    races = spark.createDataFrame([(1, 2021), (2, 2021)], RACES)
    assert title_chances(spark.createDataFrame([], RESULTS), races, 2021).count() == 0


def solved_directly(shares):
    """The skills from the normal equations."""
    drivers = sorted({r.driver_id for r in shares})
    cars = sorted({(r.race_year, r.constructor_id) for r in shares})
    x = np.zeros((len(shares), 1 + len(drivers) + len(cars)))
    x[:, 0] = 1
    for i, r in enumerate(shares):
        x[i, 1 + drivers.index(r.driver_id)] = x[i, 1 + len(drivers) + cars.index((r.race_year, r.constructor_id))] = 1
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    return dict(zip(drivers, np.linalg.solve(x.T @ x + penalty, x.T @ np.array([r.share for r in shares]))[1:]))


@pytest.mark.parametrize("archive", ["sf0.001", "odd"])
def test_skills_match_the_direct_solution(spark, data_dir, archive):
    lake = jobs.loaded_lake(spark, f"{data_dir}/{archive}")
    shares = result_shares(lake.read("results"), lake.read("races")).collect()
    exact = solved_directly(shares)
    got = jobs.driver_skill(spark, f"{data_dir}/{archive}").collect()
    assert sorted(r.driver_id for r in got) == list(exact)
    assert sum(r.entries for r in got) == len(shares)
    for row in got:
        assert row.skill == pytest.approx(exact[row.driver_id], rel=1e-3, abs=1e-4)
        assert row.mean_share == pytest.approx(np.mean([r.share for r in shares if r.driver_id == row.driver_id]))


def test_the_better_teammate_has_the_higher_skill(spark):
    # Made-up results: 1 beats 2 in the good car; 3 matches 2's points in a car that 4 gets nothing from.
    rows = [(race, d, c, None, p) for race in range(1, 9) for d, c, p in [(1, 1, 25.0), (2, 1, 10.0), (3, 2, 10.0), (4, 2, 0.0)]]
    rows += [(9, 1, 1, None, None), (9, 2, 1, None, 0.0), (1, None, 1, 1, 50.0), (77, 1, 1, 1, 25.0)]
    results, races = spark.createDataFrame(rows, RESULTS), spark.createDataFrame([(i, 2021) for i in range(1, 10)] + [(77, None)], RACES)
    got = {r.driver_id: r for r in driver_skill(results, races).collect()}
    assert got[1].skill > got[3].skill > got[2].skill > got[4].skill and got[1].entries == 8
    assert driver_skill(results.limit(0), races).count() == 0
