-- Pole positions turned into wins, per driver.
WITH pr AS (
  SELECT r.* FROM raw_results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
d AS (SELECT DISTINCT * FROM pr WHERE driverId IS NOT NULL AND grid = 1)
SELECT driverId AS driver_id, count(*) AS poles, count(*) FILTER (WHERE position = 1) AS pole_wins,
       count(*) FILTER (WHERE position = 1) / count(*) AS conversion
FROM d GROUP BY driverId
