-- Fastest recorded lap of every race, ties included.
WITH plt AS (
  SELECT r.* FROM raw_lap_times r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_lap_times GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
d AS (SELECT DISTINCT * FROM plt WHERE milliseconds IS NOT NULL),
m AS (SELECT *, min(milliseconds) OVER (PARTITION BY raceId) AS best FROM d)
SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, milliseconds AS best_ms, time
FROM m WHERE milliseconds = best
