-- Quickest stop of every race, ties included.
WITH pps AS (
  SELECT r.* FROM raw_pit_stops r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_pit_stops GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
d AS (SELECT DISTINCT * FROM pps WHERE milliseconds IS NOT NULL),
m AS (SELECT *, min(milliseconds) OVER (PARTITION BY raceId) AS best FROM d)
SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, lap, duration, milliseconds AS best_ms
FROM m WHERE milliseconds = best
