-- Seasons touched by the latest delivery.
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
)
SELECT DISTINCT race_year FROM j
WHERE file_date = (SELECT max(file_date) FROM raw_results) AND race_year IS NOT NULL
