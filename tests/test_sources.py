"""Raw delivery readers: declared schemas, CSV by position, JSON by name, and the
PERMISSIVE handling of bad values. Files are written by the tests; the rows are
made up for them."""

import json
import os

from paddock.plans.ingest import conform_delivery
from paddock.sources.feeds import FEEDS
from paddock.sources.raw import ArchiveTables, DeliveryFolders


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_csv_binds_by_position_and_keeps_placeholders(spark, scratch):
    _write(f"{scratch}/2021-03-21/races.csv",
           "raceId,year,round,circuitId,name,date,time,url\n"
           "1,2020,1,4,Spring GP,2020-03-01,14:10:00,u\n"
           "2,2020,2,\\N,autumn gp,2020-09-01,\\N,u\n"
           "3,2020,3,5,Short\n")
    rows = DeliveryFolders(spark, scratch).read("races", "2021-03-21").orderBy("raceId").collect()
    assert [r.circuitId for r in rows] == [4, None, 5]
    assert rows[1].time == "\\N" and rows[2].date is None
    assert {r.file_date for r in rows} == {"2021-03-21"}
    processed = conform_delivery(DeliveryFolders(spark, scratch).read("races", "2021-03-21"), FEEDS["races"],
                                 "2021-03-21").orderBy("race_id").collect()
    assert processed[0].race_timestamp is not None and processed[1].race_timestamp is None


def test_json_lines_nested_and_broken(spark, scratch):
    lines = [
        {"driverId": 1, "driverRef": "ash", "number": 7, "code": "ASH", "dob": "1990-01-31",
         "name": {"forename": "Ada", "surname": "Ash"}, "nationality": "Testian", "url": "u"},
        {"driverId": 2, "driverRef": "birch", "number": "7", "code": "\\N", "dob": "1990/01/31",
         "name": {"forename": "Bo"}, "nationality": None, "url": "u"},
    ]
    _write(f"{scratch}/2021-03-21/drivers.json", "\n".join(json.dumps(x) for x in lines) + "\n{broken\n")
    raw = DeliveryFolders(spark, scratch).read("drivers", "2021-03-21")
    out = conform_delivery(raw, FEEDS["drivers"], "2021-03-21").orderBy("driver_id").collect()
    assert len(out) == 3
    ada, bo, broken = out[1], out[2], out[0]
    assert broken.driver_id is None
    assert (ada.name, str(ada.dob), ada.number) == ("Ada Ash", "1990-01-31", 7)
    assert (bo.name, bo.dob, bo.number, bo.code) == (None, None, None, "\\N")


def test_multiline_json_and_split_files(spark, scratch):
    stops = [{"raceId": 1, "driverId": 2, "stop": 1, "lap": 10, "time": "14:30:00", "duration": "22.1",
              "milliseconds": 22100},
             {"raceId": 1, "driverId": 3, "stop": 1, "lap": 11, "time": "14:31:00", "duration": "1:02.100",
              "milliseconds": "oops"}]
    _write(f"{scratch}/2021-03-21/pit_stops.json", json.dumps(stops, indent=2))
    _write(f"{scratch}/2021-03-21/lap_times/lap_times_split_1.csv", "1,2,1,1,1:40.000,100000\n")
    _write(f"{scratch}/2021-03-21/lap_times/lap_times_split_2.csv", "1,3,1,2,1:41.000,101000\n1,3,2\n")
    _write(f"{scratch}/2021-03-21/qualifying/qualifying_split_1.json",
           json.dumps([{"qualifyId": 1, "raceId": 1, "driverId": 2, "constructorId": 1, "number": 7,
                        "position": 1, "q1": "1:30.000", "q2": "", "q3": None}]))
    src = DeliveryFolders(spark, scratch)
    pit = src.read("pit_stops", "2021-03-21").orderBy("driverId").collect()
    assert [p.milliseconds for p in pit] == [22100, None]
    laps = src.read("lap_times", "2021-03-21").collect()
    assert len(laps) == 3 and sum(1 for r in laps if r.milliseconds is None) == 1
    q = src.read("qualifying", "2021-03-21").first()
    assert (q.q1, q.q2, q.q3) == ("1:30.000", "", None)
    assert src.deliveries() == ["2021-03-21"]


def test_archive_reads_one_delivery(spark, data_dir):
    src = ArchiveTables(spark, f"{data_dir}/sf0.001")
    deliveries = src.deliveries()
    assert deliveries == sorted(deliveries) and len(deliveries) >= 2
    first = src.read("circuits", deliveries[0])
    assert {r.file_date for r in first.select("file_date").distinct().collect()} == {deliveries[0]}
