-- Elapsed time and gap to the leader per race, lap and car.
WITH plt AS (
  SELECT r.* FROM raw_lap_times r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_lap_times GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
d AS (SELECT DISTINCT * FROM plt),
n AS (SELECT raceId, driverId, lap, milliseconds,
             row_number() OVER (PARTITION BY raceId, driverId ORDER BY lap) AS idx,
             sum(CASE WHEN milliseconds IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY raceId, driverId ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gaps,
             sum(CAST(milliseconds AS BIGINT)) OVER (PARTITION BY raceId, driverId ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS elapsed_ms
      FROM d),
b AS (SELECT *, sum(CASE WHEN lap = idx AND gaps = 0 THEN 0 ELSE 1 END) OVER (PARTITION BY raceId, driverId ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS broken FROM n),
k AS (SELECT * FROM b WHERE broken = 0)
SELECT raceId AS race_id, lap, driverId AS driver_id, CAST(elapsed_ms AS BIGINT) AS elapsed_ms,
       CAST(elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS BIGINT) AS gap_ms,
       CAST(rank() OVER (PARTITION BY raceId, lap ORDER BY elapsed_ms) AS INT) AS place
FROM k
