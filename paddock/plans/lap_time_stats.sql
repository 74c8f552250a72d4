-- Per race and car lap statistics.
WITH plt AS (
  SELECT r.* FROM raw_lap_times r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_lap_times GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
d AS (SELECT DISTINCT * FROM plt)
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT lap) AS laps, count(milliseconds) AS timed_laps,
       min(milliseconds) AS best_ms, max(milliseconds) AS worst_ms, avg(milliseconds) AS mean_ms,
       stddev_samp(milliseconds) AS stddev_ms, max(lap) AS last_lap
FROM d GROUP BY raceId, driverId
