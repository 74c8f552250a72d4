"""Misspelt names against a comparison of all pairs."""

import pytest
from pyspark.sql import Row

from paddock.plans.names import misspelt_names, plain_form


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_equals_all_pairs(spark, data_dir, max_edits):
    made_up = [(1, "Ana", "Núñez"), (1, "Ana", "Nunez"), (2, "ANA ", "Nunes"), (3, "Anna", "Nunez"), (4, "Jo", "Wu"), (5, "Jo", "Wü"), (6, "Jo", None), (7, "J", "W"), (8, "Nunez", "Ana")]
    drivers = spark.createDataFrame([(i, Row(forename=f, surname=s)) for i, f, s in made_up], "driverId long, name struct<forename:string,surname:string>")
    teams = spark.read.parquet(f"{data_dir}/sf0.001/raw_constructors.parquet")
    named = {("driver", f"{f} {s}", i) for i, f, s in made_up if s} | {("team", r.name, r.constructorId) for r in teams.collect() if r.name is not None}
    names, expected = sorted({(kind, name) for kind, name, _ in named}), set()
    ids = {key: {i for kind, name, i in named if (kind, name) == key} for key in names}
    for a in names:
        for b in names:
            if a[0] == b[0] and a[1] < b[1] and (edits := _edits(plain_form(a[1]), plain_form(b[1]))) <= max_edits:
                expected.add((a[0], a[1], b[1], edits, bool(ids[a] & ids[b])))
    assert {tuple(r) for r in misspelt_names(drivers, teams, max_edits).collect()} == expected and expected
