-- Added, removed and changed ids between consecutive dimension snapshots.
WITH circuits_sets AS (
  SELECT circuitId AS id, file_date, list_sort(list(DISTINCT to_json(struct_pack("circuitId" := "circuitId", "circuitRef" := "circuitRef", "name" := "name", "location" := "location", "country" := "country", "lat" := "lat", "lng" := "lng", "alt" := "alt", "url" := "url")))) AS s
  FROM raw_circuits GROUP BY circuitId, file_date
),
circuits_pairs AS (
  SELECT file_date AS next_file_date, lag(file_date) OVER (ORDER BY file_date) AS prev_file_date
  FROM (SELECT DISTINCT file_date FROM raw_circuits) QUALIFY prev_file_date IS NOT NULL
),
races_sets AS (
  SELECT raceId AS id, file_date, list_sort(list(DISTINCT to_json(struct_pack("raceId" := "raceId", "year" := "year", "round" := "round", "circuitId" := "circuitId", "name" := "name", "date" := "date", "time" := "time", "url" := "url")))) AS s
  FROM raw_races GROUP BY raceId, file_date
),
races_pairs AS (
  SELECT file_date AS next_file_date, lag(file_date) OVER (ORDER BY file_date) AS prev_file_date
  FROM (SELECT DISTINCT file_date FROM raw_races) QUALIFY prev_file_date IS NOT NULL
),
constructors_sets AS (
  SELECT constructorId AS id, file_date, list_sort(list(DISTINCT to_json(struct_pack("constructorId" := "constructorId", "constructorRef" := "constructorRef", "name" := "name", "nationality" := "nationality", "url" := "url")))) AS s
  FROM raw_constructors GROUP BY constructorId, file_date
),
constructors_pairs AS (
  SELECT file_date AS next_file_date, lag(file_date) OVER (ORDER BY file_date) AS prev_file_date
  FROM (SELECT DISTINCT file_date FROM raw_constructors) QUALIFY prev_file_date IS NOT NULL
),
drivers_sets AS (
  SELECT driverId AS id, file_date, list_sort(list(DISTINCT to_json(struct_pack("driverId" := "driverId", "driverRef" := "driverRef", "number" := "number", "code" := "code", "dob" := "dob", "name" := "name", "nationality" := "nationality", "url" := "url")))) AS s
  FROM raw_drivers GROUP BY driverId, file_date
),
drivers_pairs AS (
  SELECT file_date AS next_file_date, lag(file_date) OVER (ORDER BY file_date) AS prev_file_date
  FROM (SELECT DISTINCT file_date FROM raw_drivers) QUALIFY prev_file_date IS NOT NULL
)
SELECT 'circuits' AS feed, id, prev_file_date, next_file_date,
       CASE WHEN ps IS NULL THEN 'added' WHEN ns IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (
  SELECT coalesce(a.id, b.id) AS id, coalesce(a.prev_file_date, b.prev_file_date) AS prev_file_date,
         coalesce(a.next_file_date, b.next_file_date) AS next_file_date, a.s AS ns, b.s AS ps
  FROM (SELECT s.id, p.prev_file_date, p.next_file_date, s.s FROM circuits_sets s JOIN circuits_pairs p ON s.file_date = p.next_file_date) a
  FULL JOIN (SELECT s.id, p.prev_file_date, p.next_file_date, s.s FROM circuits_sets s JOIN circuits_pairs p ON s.file_date = p.prev_file_date) b
    ON a.id = b.id AND a.prev_file_date = b.prev_file_date AND a.next_file_date = b.next_file_date
)
WHERE ps IS NULL OR ns IS NULL OR ps <> ns
UNION ALL
SELECT 'races' AS feed, id, prev_file_date, next_file_date,
       CASE WHEN ps IS NULL THEN 'added' WHEN ns IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (
  SELECT coalesce(a.id, b.id) AS id, coalesce(a.prev_file_date, b.prev_file_date) AS prev_file_date,
         coalesce(a.next_file_date, b.next_file_date) AS next_file_date, a.s AS ns, b.s AS ps
  FROM (SELECT s.id, p.prev_file_date, p.next_file_date, s.s FROM races_sets s JOIN races_pairs p ON s.file_date = p.next_file_date) a
  FULL JOIN (SELECT s.id, p.prev_file_date, p.next_file_date, s.s FROM races_sets s JOIN races_pairs p ON s.file_date = p.prev_file_date) b
    ON a.id = b.id AND a.prev_file_date = b.prev_file_date AND a.next_file_date = b.next_file_date
)
WHERE ps IS NULL OR ns IS NULL OR ps <> ns
UNION ALL
SELECT 'constructors' AS feed, id, prev_file_date, next_file_date,
       CASE WHEN ps IS NULL THEN 'added' WHEN ns IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (
  SELECT coalesce(a.id, b.id) AS id, coalesce(a.prev_file_date, b.prev_file_date) AS prev_file_date,
         coalesce(a.next_file_date, b.next_file_date) AS next_file_date, a.s AS ns, b.s AS ps
  FROM (SELECT s.id, p.prev_file_date, p.next_file_date, s.s FROM constructors_sets s JOIN constructors_pairs p ON s.file_date = p.next_file_date) a
  FULL JOIN (SELECT s.id, p.prev_file_date, p.next_file_date, s.s FROM constructors_sets s JOIN constructors_pairs p ON s.file_date = p.prev_file_date) b
    ON a.id = b.id AND a.prev_file_date = b.prev_file_date AND a.next_file_date = b.next_file_date
)
WHERE ps IS NULL OR ns IS NULL OR ps <> ns
UNION ALL
SELECT 'drivers' AS feed, id, prev_file_date, next_file_date,
       CASE WHEN ps IS NULL THEN 'added' WHEN ns IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (
  SELECT coalesce(a.id, b.id) AS id, coalesce(a.prev_file_date, b.prev_file_date) AS prev_file_date,
         coalesce(a.next_file_date, b.next_file_date) AS next_file_date, a.s AS ns, b.s AS ps
  FROM (SELECT s.id, p.prev_file_date, p.next_file_date, s.s FROM drivers_sets s JOIN drivers_pairs p ON s.file_date = p.next_file_date) a
  FULL JOIN (SELECT s.id, p.prev_file_date, p.next_file_date, s.s FROM drivers_sets s JOIN drivers_pairs p ON s.file_date = p.prev_file_date) b
    ON a.id = b.id AND a.prev_file_date = b.prev_file_date AND a.next_file_date = b.next_file_date
)
WHERE ps IS NULL OR ns IS NULL OR ps <> ns
