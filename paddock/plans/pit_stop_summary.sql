-- Stops per race and team.
WITH pps AS (
  SELECT r.* FROM raw_pit_stops r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_pit_stops GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
pr AS (
  SELECT r.* FROM raw_results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
d AS (SELECT DISTINCT * FROM pps),
team AS (SELECT raceId, driverId, min(constructorId) AS constructorId FROM pr
         WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY raceId, driverId)
SELECT d.raceId AS race_id, team.constructorId AS constructor_id, count(*) AS stops,
       count(d.milliseconds) AS timed, avg(d.milliseconds) AS mean_ms, min(d.milliseconds) AS best_ms
FROM d JOIN team ON team.raceId = d.raceId AND team.driverId = d.driverId
GROUP BY d.raceId, team.constructorId
