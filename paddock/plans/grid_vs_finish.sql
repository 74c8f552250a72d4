-- Places gained from grid to classified finish, per season and driver.
WITH pr AS (
  SELECT r.* FROM raw_results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races)),
d AS (SELECT DISTINCT * FROM pr)
SELECT lr.year AS race_year, d.driverId AS driver_id, count(*) AS starts, avg(d.grid - d.position) AS avg_gained,
       max(d.grid - d.position) AS best_gain
FROM d JOIN lr ON lr.raceId = d.raceId
WHERE d.driverId IS NOT NULL AND lr.year IS NOT NULL AND d.position IS NOT NULL AND d.grid IS NOT NULL AND d.grid > 0
GROUP BY ALL
