"""A delivery without some fact files goes through the whole batch and leaves their tables alone."""

import duckdb

from paddock import jobs

FILE_DATE = "2021-04-18"


def test_reports_what_came_and_what_is_stored(spark, data_dir):
    got = {r.feed: tuple(r)[1:] for r in jobs.run_incomplete_delivery(spark, f"{data_dir}/sf0.001", FILE_DATE).collect()}
    expected = {}
    for feed in ("results", "pit_stops", "lap_times", "qualifying"):
        table = f"'{data_dir}/sf0.001/raw_{feed}.parquet'"
        rows, races = duckdb.execute(f"SELECT count(*), count(DISTINCT coalesce(raceId, -1)) FROM {table} WHERE file_date = '{FILE_DATE}'").fetchone()
        stored, = duckdb.execute(f"""SELECT count(*) FROM {table} r JOIN (
            SELECT raceId, max(file_date) AS last FROM {table} WHERE file_date <= '{FILE_DATE}' GROUP BY raceId) m
            ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last""").fetchone()
        expected[feed] = (rows > 0, rows, races, stored)
    assert got == expected
    assert not all(delivered for delivered, *_ in got.values())
