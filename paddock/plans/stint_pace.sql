-- Mean lap time and its drift per car and stint between pit stops.
WITH l AS (
  SELECT DISTINCT r.raceId, r.driverId, r.lap, r.milliseconds FROM raw_lap_times r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_lap_times GROUP BY raceId) m ON r.raceId = m.raceId AND r.file_date = m.fd
  WHERE driverId IS NOT NULL AND lap IS NOT NULL
),
s AS (
  SELECT DISTINCT r.raceId, r.driverId, r.lap FROM raw_pit_stops r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_pit_stops GROUP BY raceId) m ON r.raceId = m.raceId AND r.file_date = m.fd
  WHERE driverId IS NOT NULL AND lap IS NOT NULL
),
n AS (
  SELECT l.raceId, l.driverId, l.lap, l.milliseconds, 1 + count(s.lap) FILTER (WHERE s.lap < l.lap) AS stint,
         l.lap <> 1 AND l.milliseconds IS NOT NULL AND count(s.lap) FILTER (WHERE s.lap = l.lap) = 0 AS timed
  FROM l LEFT JOIN s ON s.raceId = l.raceId AND s.driverId = l.driverId
  WHERE l.raceId IN (SELECT raceId FROM s)
  GROUP BY l.raceId, l.driverId, l.lap, l.milliseconds
)
SELECT raceId AS race_id, driverId AS driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       count(*) FILTER (WHERE timed) AS timed_laps, avg(milliseconds) FILTER (WHERE timed) AS mean_ms,
       CASE WHEN count(*) FILTER (WHERE timed) > 1 THEN regr_slope(milliseconds, lap) FILTER (WHERE timed) END AS drift_ms
FROM n GROUP BY raceId, driverId, stint
