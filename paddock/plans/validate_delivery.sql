-- Defect counts per feed and check for the latest delivery.
WITH fd AS (SELECT max(file_date) AS d FROM raw_results),
c AS (
  SELECT 'circuits' AS feed, count(*) AS n, count(*) FILTER (WHERE circuitId IS NULL) AS nk,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM raw_circuits WHERE file_date = (SELECT d FROM fd))) AS rep
  FROM raw_circuits WHERE file_date = (SELECT d FROM fd)
  UNION ALL
  SELECT 'races', count(*), count(*) FILTER (WHERE raceId IS NULL),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM raw_races WHERE file_date = (SELECT d FROM fd)))
  FROM raw_races WHERE file_date = (SELECT d FROM fd)
  UNION ALL
  SELECT 'constructors', count(*), 0,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM raw_constructors WHERE file_date = (SELECT d FROM fd)))
  FROM raw_constructors WHERE file_date = (SELECT d FROM fd)
  UNION ALL
  SELECT 'drivers', count(*), count(*) FILTER (WHERE driverId IS NULL),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM raw_drivers WHERE file_date = (SELECT d FROM fd)))
  FROM raw_drivers WHERE file_date = (SELECT d FROM fd)
  UNION ALL
  SELECT 'results', count(*), count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL OR constructorId IS NULL OR grid IS NULL
                                               OR positionText IS NULL OR positionOrder IS NULL OR points IS NULL OR laps IS NULL OR statusId IS NULL),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM raw_results WHERE file_date = (SELECT d FROM fd)))
  FROM raw_results WHERE file_date = (SELECT d FROM fd)
  UNION ALL
  SELECT 'pit_stops', count(*), count(*) FILTER (WHERE duration IS NULL OR milliseconds IS NULL),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM raw_pit_stops WHERE file_date = (SELECT d FROM fd)))
  FROM raw_pit_stops WHERE file_date = (SELECT d FROM fd)
  UNION ALL
  SELECT 'lap_times', count(*), count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL OR lap IS NULL),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM raw_lap_times WHERE file_date = (SELECT d FROM fd)))
  FROM raw_lap_times WHERE file_date = (SELECT d FROM fd)
  UNION ALL
  SELECT 'qualifying', count(*), count(*) FILTER (WHERE qualifyId IS NULL OR raceId IS NULL OR driverId IS NULL OR constructorId IS NULL OR number IS NULL),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM raw_qualifying WHERE file_date = (SELECT d FROM fd)))
  FROM raw_qualifying WHERE file_date = (SELECT d FROM fd)
)
SELECT feed, 'rows' AS "check", n AS bad_rows FROM c
UNION ALL SELECT feed, 'null_key', nk FROM c
UNION ALL SELECT feed, 'repeated', rep FROM c
