"""Streaming ingestion resumes from its checkpoint and ends where batch loads end."""

import os
import uuid
from paddock.streaming.leaderboard import PARTS, lap_leaderboard, read_leaderboard, start_leaderboard_stream

LANDED = "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds int, file_date string"

# Made-up lap rows: race 1 is delivered twice (the second delivery replaces it),
# race 2 once; one row is repeated and one has no time.
FIRST = [(1, 1, 1, 1, "1:40.000", 100000, "2021-03-21"), (1, 1, 2, 2, "1:41.000", 101000, "2021-03-21"),
         (2, 7, 1, 1, "1:30.000", 90000, "2021-03-21"), (2, 7, 1, 1, "1:30.000", 90000, "2021-03-21"),
         (2, 8, 1, None, None, None, "2021-03-21")]
SECOND = [(1, 1, 1, 1, "1:39.000", 99000, "2021-03-28")]


def test_leaderboard_stream_matches_batch(spark, scratch):
    landing, checkpoint, table = f"{scratch}/landing", f"{scratch}/checkpoint", f"{scratch}/board"
    for i, rows in enumerate([SECOND, FIRST]):
        spark.createDataFrame(rows, LANDED).write.parquet(f"{landing}/d={i}")
        start_leaderboard_stream(spark, landing, table, checkpoint).awaitTermination()
    got = sorted(read_leaderboard(spark, table).collect())
    want = sorted(lap_leaderboard(spark.createDataFrame(FIRST + SECOND, LANDED)).collect())
    assert got == want
    car = {(r.race_id, r.driver_id): r for r in got}
    assert (car[(1, 1)].last_lap, car[(1, 1)].position, car[(1, 1)].laps_seen) == (2, 2, 2)
    assert car[(2, 7)].elapsed_ms == 90000 and car[(2, 8)].position is None


def test_leaderboard_folders_do_not_grow_with_races(spark, scratch):
    # Made-up laps: one car in each of 200 races, then one of these races goes on.
    landing, checkpoint, table = f"{scratch}/landing", f"{scratch}/checkpoint", f"{scratch}/board"
    first = [(race, 1, 1, 1, "1:40.000", 100000, "2021-03-21") for race in range(200)]
    for i, rows in enumerate([first, [(7, 1, 2, 3, "1:41.000", 101000, "2021-03-28")]]):
        spark.createDataFrame(rows, LANDED).write.parquet(f"{landing}/d={i}")
        start_leaderboard_stream(spark, landing, table, checkpoint).awaitTermination()
    lines = {r.race_id: r for r in read_leaderboard(spark, table).collect()}
    assert len(lines) == 200 and (lines[7].last_lap, lines[7].position, lines[7].elapsed_ms) == (2, 3, 201000)
    assert sum(name.startswith("part=") for name in os.listdir(table)) <= PARTS
