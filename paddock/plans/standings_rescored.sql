-- Season standings as awarded, and under one points scale.
WITH pr AS (
  SELECT DISTINCT r.* FROM raw_results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m ON r.raceId = m.raceId AND r.file_date = m.fd
  WHERE driverId IS NOT NULL
),
lr AS (SELECT DISTINCT raceId, year FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races) AND year IS NOT NULL),
t AS (
  SELECT lr.year AS race_year, driverId AS driver_id, count(*) FILTER (WHERE position = 1) AS wins,
         coalesce(sum(points), 0)::DOUBLE AS awarded_points,
         sum(coalesce(CASE WHEN position > 0 THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position] END, 0))::DOUBLE AS rescored_points
  FROM pr JOIN lr USING (raceId) GROUP BY ALL
)
SELECT race_year, driver_id, wins, awarded_points,
       rank() OVER (PARTITION BY race_year ORDER BY awarded_points DESC, wins DESC) AS awarded_rank, rescored_points,
       rank() OVER (PARTITION BY race_year ORDER BY rescored_points DESC, wins DESC) AS rescored_rank
FROM t
