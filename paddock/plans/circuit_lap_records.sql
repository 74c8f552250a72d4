-- Fastest lap ever per circuit, ties included.
WITH plt AS (
  SELECT r.* FROM raw_lap_times r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_lap_times GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races)),
t AS (SELECT plt.raceId, plt.driverId, plt.lap, plt.milliseconds, lr.circuitId, lr.year
      FROM plt JOIN lr ON lr.raceId = plt.raceId WHERE plt.milliseconds IS NOT NULL),
m AS (SELECT *, min(milliseconds) OVER (PARTITION BY circuitId) AS best FROM t)
SELECT DISTINCT circuitId AS circuit_id, raceId AS race_id, driverId AS driver_id, lap, milliseconds AS record_ms,
       year AS race_year
FROM m WHERE milliseconds = best
