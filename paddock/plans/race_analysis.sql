-- One row per distinct results row, with the same driver's qualifying, laps and pit stops.
WITH r AS (
  SELECT DISTINCT t.* FROM raw_results t
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m ON t.raceId = m.raceId AND t.file_date = m.fd
  WHERE driverId IS NOT NULL
),
q AS (
  SELECT t.* FROM raw_qualifying t
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_qualifying GROUP BY raceId) m ON t.raceId = m.raceId AND t.file_date = m.fd
),
l AS (
  SELECT DISTINCT t.* FROM raw_lap_times t
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_lap_times GROUP BY raceId) m ON t.raceId = m.raceId AND t.file_date = m.fd
),
s AS (
  SELECT DISTINCT t.* FROM raw_pit_stops t
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_pit_stops GROUP BY raceId) m ON t.raceId = m.raceId AND t.file_date = m.fd
  WHERE driverId IS NOT NULL
),
bq AS (
  SELECT raceId, driverId, min(CASE WHEN regexp_full_match(t, '[0-9]+:[0-5][0-9]\.[0-9]{3}')
    THEN split_part(t, ':', 1)::BIGINT * 60000 + replace(split_part(t, ':', 2), '.', '')::BIGINT END) AS quali_ms
  FROM (SELECT raceId, driverId, unnest([q1, q2, q3]) AS t FROM q) GROUP BY ALL
),
bl AS (SELECT raceId, driverId, min(milliseconds) AS best_lap_ms, avg(milliseconds) AS mean_lap_ms FROM l GROUP BY ALL),
bs AS (SELECT raceId, driverId, count(DISTINCT stop) AS stops, sum(milliseconds)::BIGINT AS pit_ms FROM s GROUP BY ALL)
SELECT driverId AS driver_id, constructorId AS constructor_id, grid, position, points, quali_ms, best_lap_ms, mean_lap_ms,
       CASE WHEN raceId IN (SELECT raceId FROM s) THEN coalesce(stops, 0) END AS pit_stops, pit_ms, raceId AS race_id
FROM r LEFT JOIN bq USING (raceId, driverId) LEFT JOIN bl USING (raceId, driverId) LEFT JOIN bs USING (raceId, driverId)
