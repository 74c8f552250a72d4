-- Rows and distinct races per delivery and feed.
SELECT file_date, 'circuits' AS feed, count(*) AS rows, CAST(NULL AS BIGINT) AS races FROM raw_circuits GROUP BY file_date
UNION ALL SELECT file_date, 'races', count(*), count(DISTINCT raceId) FROM raw_races GROUP BY file_date
UNION ALL SELECT file_date, 'constructors', count(*), NULL FROM raw_constructors GROUP BY file_date
UNION ALL SELECT file_date, 'drivers', count(*), NULL FROM raw_drivers GROUP BY file_date
UNION ALL SELECT file_date, 'results', count(*), count(DISTINCT raceId) FROM raw_results GROUP BY file_date
UNION ALL SELECT file_date, 'pit_stops', count(*), count(DISTINCT raceId) FROM raw_pit_stops GROUP BY file_date
UNION ALL SELECT file_date, 'lap_times', count(*), count(DISTINCT raceId) FROM raw_lap_times GROUP BY file_date
UNION ALL SELECT file_date, 'qualifying', count(*), count(DISTINCT raceId) FROM raw_qualifying GROUP BY file_date
