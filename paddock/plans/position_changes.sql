-- Places gained and lost per race and car.
WITH plt AS (
  SELECT r.* FROM raw_lap_times r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_lap_times GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
d AS (SELECT DISTINCT * FROM plt WHERE position IS NOT NULL),
w AS (SELECT raceId, driverId, lap, position,
             position - lag(position) OVER (PARTITION BY raceId, driverId ORDER BY lap, position) AS dlt
      FROM d)
SELECT raceId AS race_id, driverId AS driver_id,
       CAST(sum(CASE WHEN dlt < 0 THEN -dlt ELSE 0 END) AS BIGINT) AS gained,
       CAST(sum(CASE WHEN dlt > 0 THEN dlt ELSE 0 END) AS BIGINT) AS lost,
       count(*) FILTER (WHERE dlt <> 0) AS changes,
       arg_min(position, (lap, position)) AS first_position,
       arg_max(position, (lap, position)) AS last_position
FROM w GROUP BY raceId, driverId
