-- One line per season with the leader's margin.
WITH j AS (
  SELECT ra.year AS race_year, ra.name AS race_name,
         try_strptime(ra.date || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') AS race_date,
         c.location AS circuit_location,
         struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team,
         r.grid, r.fastestLap AS fastest_lap, r.points, r.position, r.file_date, r.raceId AS race_id
  FROM raw_results r
  JOIN raw_races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
  JOIN raw_circuits c ON c.circuitId = ra.circuitId AND c.file_date = r.file_date
  JOIN raw_drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
  JOIN raw_constructors k ON k.constructorId = r.constructorId AND k.file_date = r.file_date
),
rr AS (
  SELECT j.* FROM j JOIN (SELECT race_id, max(file_date) AS fd FROM j GROUP BY race_id) m
    ON j.race_id = m.race_id AND j.file_date = m.fd
),
ds AS (
  SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank
  FROM (SELECT race_year, driver_nationality, driver_name, team, sum(points) AS total_points,
               count(*) FILTER (WHERE position = 1) AS wins
        FROM rr WHERE race_year IS NOT NULL GROUP BY ALL)
),
t AS (SELECT race_year, total_points, row_number() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS k
      FROM (SELECT DISTINCT race_year, total_points FROM ds WHERE total_points IS NOT NULL)),
m AS (SELECT race_year, max(total_points) AS leader_points,
             CASE WHEN count(*) = 2 THEN max(total_points) - min(total_points) END AS margin
      FROM t WHERE k <= 2 GROUP BY race_year)
SELECT s.race_year, s.races, s.drivers, s.teams, s.points, m.leader_points, m.margin
FROM (SELECT race_year, count(DISTINCT race_id) AS races, count(DISTINCT driver_name) AS drivers,
             count(DISTINCT team) AS teams, sum(points) AS points
      FROM rr WHERE race_year IS NOT NULL GROUP BY race_year) s
LEFT JOIN m ON m.race_year = s.race_year
