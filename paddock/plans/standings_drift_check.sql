-- Stored driver standings against a recomputation with the latest snapshots.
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
ls AS (SELECT max(file_date) AS fd FROM raw_results),
pr AS (
  SELECT r.* FROM raw_results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
fr AS (
  SELECT ra.year AS race_year, struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
         d.nationality AS driver_nationality, k.name AS team, r.points, r.position
  FROM pr r
  JOIN raw_races ra ON ra.raceId = r.raceId AND ra.file_date = (SELECT max(file_date) FROM raw_races)
  JOIN raw_circuits c ON c.circuitId = ra.circuitId AND c.file_date = (SELECT max(file_date) FROM raw_circuits)
  JOIN raw_drivers d ON d.driverId = r.driverId AND d.file_date = (SELECT max(file_date) FROM raw_drivers)
  JOIN raw_constructors k ON k.constructorId = r.constructorId AND k.file_date = (SELECT max(file_date) FROM raw_constructors)
),
fs AS (
  SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank
  FROM (SELECT race_year, driver_nationality, driver_name, team, sum(points) AS total_points,
               count(*) FILTER (WHERE position = 1) AS wins
        FROM fr WHERE race_year IS NOT NULL GROUP BY ALL)
),
a AS (SELECT race_year, driver_nationality, driver_name, team, total_points, wins, rank FROM ds),
b AS (SELECT race_year, driver_nationality, driver_name, team, total_points, wins, rank FROM fs),
diff AS (SELECT * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
         UNION ALL SELECT * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)),
years AS (SELECT race_year FROM a UNION SELECT race_year FROM b)
SELECT y.race_year,
       (SELECT count(*) FROM a WHERE a.race_year = y.race_year) AS stored_rows,
       (SELECT count(*) FROM b WHERE b.race_year = y.race_year) AS fresh_rows,
       (SELECT count(*) FROM diff WHERE diff.race_year = y.race_year) AS differing_rows,
       (SELECT count(*) FROM diff WHERE diff.race_year = y.race_year) > 0 AS stale
FROM years y
