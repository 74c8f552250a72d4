"""A tiny hand-made racing archive with known standings.

Everything here is made up for the tests: four drivers, two teams, two
circuits and five races over two seasons, delivered in three batches. It has
ties on points and wins, a team change, fractional points, an unclassified
car, a result for an unknown driver and a race at an unknown circuit.
"""

from pyspark.sql import Row
from pyspark.sql.types import StringType, StructField, StructType

from paddock.sources.feeds import FEEDS

DELIVERIES = ["2021-03-21", "2021-03-28", "2021-04-04"]

CIRCUITS = [(1, "north", "Northtown GP", "Northtown", "Testland"), (2, "south", "Southport GP", "Southport", "Testland")]
TEAMS = [(1, "red", "Red"), (2, "blue", "Blue")]
DRIVERS = [(1, "ash", "Ada", "Ash"), (2, "birch", "Bo", "Birch"), (3, "cedar", "Cy", "Cedar"), (4, "dune", "Di", "Dune")]
RACES = [(1, 2020, 1, 1), (2, 2020, 2, 2), (3, 2021, 1, 1), (4, 2021, 2, 2), (5, 2020, 3, 99)]

# (file_date, race, driver, team, position, points)
RESULTS = [
    ("2021-03-21", 1, 1, 1, 1, 25.0),
    ("2021-03-21", 1, 2, 2, 2, 18.0),
    ("2021-03-21", 1, 3, 1, 3, 15.0),
    ("2021-03-21", 1, 4, 2, None, 0.0),
    ("2021-03-21", 2, 2, 2, 1, 25.0),
    ("2021-03-21", 2, 1, 1, 2, 18.0),
    ("2021-03-21", 2, 4, 2, 3, 15.0),
    ("2021-03-21", 2, 3, 2, 4, 12.0),
    ("2021-03-21", 2, 99, 1, 5, 10.0),
    ("2021-03-21", 5, 1, 1, 1, 25.0),
    ("2021-03-28", 3, 1, 1, 1, 12.5),
    ("2021-03-28", 3, 2, 2, 2, 9.0),
    ("2021-04-04", 4, 2, 2, 7, 3.5),
    ("2021-04-04", 4, 1, 1, None, 0.0),
]

EXPECTED_DRIVER_STANDINGS = {
    (2020, "Ada Ash", "Red", 43.0, 1, 1),
    (2020, "Bo Birch", "Blue", 43.0, 1, 1),
    (2020, "Cy Cedar", "Red", 15.0, 0, 3),
    (2020, "Di Dune", "Blue", 15.0, 0, 3),
    (2020, "Cy Cedar", "Blue", 12.0, 0, 5),
    (2021, "Ada Ash", "Red", 12.5, 1, 1),
    (2021, "Bo Birch", "Blue", 12.5, 0, 2),
}
EXPECTED_CONSTRUCTOR_STANDINGS = {
    (2020, "Blue", 70.0, 1, 1),
    (2020, "Red", 58.0, 1, 2),
    (2021, "Red", 12.5, 1, 1),
    (2021, "Blue", 12.5, 0, 2),
}
EXPECTED_DOMINANT_DRIVERS = {
    ("Ada Ash", 4, 55.5, 13.875, 1),
    ("Bo Birch", 4, 55.5, 13.875, 1),
}


def _frame(spark, feed, rows):
    schema = StructType(FEEDS[feed].raw_schema.fields + [StructField("file_date", StringType(), True)])
    return spark.createDataFrame(rows, schema)


def write_archive(spark, root, deliveries=DELIVERIES, results=RESULTS, extra_results=()):
    """Write the made-up archive as raw_<feed>.parquet tables under ``root``."""
    circuits, races, teams, drivers = [], [], [], []
    for d in deliveries:
        circuits += [(i, ref, name, loc, country, 0.0, 0.0, 10, "u", d) for i, ref, name, loc, country in CIRCUITS]
        races += [(i, y, rnd, c, f"Race {i}", f"{y}-0{rnd}-01", "14:00:00", "u", d) for i, y, rnd, c in RACES]
        teams += [(i, ref, name, "Testian", "u", d) for i, ref, name in TEAMS]
        drivers += [(i, ref, None, ref[:3].upper(), "1990-01-01", Row(forename=f, surname=s), "Testian", "u", d)
                    for i, ref, f, s in DRIVERS]
    res = [(race, drv, team, 7, 1, pos, str(pos or "R"), n + 1, pts, 50, None, None, None, None, None, None, 1, d)
           for n, (d, race, drv, team, pos, pts) in enumerate(list(results) + list(extra_results))]
    tables = {"circuits": circuits, "races": races, "constructors": teams, "drivers": drivers, "results": res,
              "pit_stops": [], "lap_times": [], "qualifying": []}
    for feed, rows in tables.items():
        _frame(spark, feed, rows).write.mode("overwrite").parquet(f"{root}/raw_{feed}.parquet")
    return root
