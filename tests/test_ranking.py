"""The distributed competition rank against Spark's window rank (brute force)."""

import random


def _rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        season = rnd.choice([2019, 2020, 2021, None])
        points = rnd.choice([None, 0.0, 0.0, 0.0, 0.5, 1.0, 10.0, 25.0, rnd.uniform(0, 100)])
        wins = rnd.choice([None, 0, 0, 1, 2, 3])
        rows.append((i, season, points, wins))
    return rows


def test_points_streaks_against_brute_force(spark):
    import random

    from paddock.plans.careers import points_streaks

    rnd = random.Random(3)
    dates = [f"2020-0{m}-0{d}" for m in range(1, 4) for d in range(1, 4)] + [None]
    races = [(r, rnd.choice(dates)) for r in range(1, 40)]
    rows = []
    for driver in range(1, 6):
        for race, _ in races:
            if rnd.random() < (0.95 if driver == 1 else 0.5):
                rows.append((race, driver, rnd.choice([0.0, 0.0, 1.0, 10.0, None])))
    results = spark.createDataFrame(rows, "race_id bigint, driver_id bigint, points float")
    dates_df = spark.createDataFrame(races, "race_id bigint, date string")
    got = {r.driver_id: (r.races, r.longest_streak, r.streak_start_race)
           for r in points_streaks(results, dates_df).collect()}

    date_of = dict(races)
    want = {}
    for driver in range(1, 6):
        mine = sorted({race for race, d, _ in rows if d == driver},
                      key=lambda r: (date_of[r] is None, date_of[r] or "", r))
        scored = [sum(p or 0 for race, d, p in rows if d == driver and race == r) > 0 for r in mine]
        best, start, run, run_start = 0, None, 0, None
        for race, ok in zip(mine, scored):
            run, run_start = (run + 1, run_start or race) if ok else (0, None)
            if run > best:
                best, start = run, run_start
        want[driver] = (len(mine), best, start)
    assert got == want
