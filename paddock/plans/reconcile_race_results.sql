-- Stored result rows against reporting rows per race.
WITH pr AS (
  SELECT r.* FROM raw_results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
j AS (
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
a AS (SELECT raceId AS race_id, count(*) AS n FROM pr GROUP BY raceId),
b AS (SELECT race_id, count(*) AS n FROM rr GROUP BY race_id)
SELECT coalesce(a.race_id, b.race_id) AS race_id, coalesce(a.n, 0) AS result_rows, coalesce(b.n, 0) AS report_rows,
       CASE WHEN coalesce(a.n, 0) = coalesce(b.n, 0) THEN 'equal' WHEN coalesce(b.n, 0) < coalesce(a.n, 0) THEN 'lost' ELSE 'multiplied' END AS status
FROM a FULL JOIN b ON a.race_id IS NOT DISTINCT FROM b.race_id
