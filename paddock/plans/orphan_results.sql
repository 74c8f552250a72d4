-- Result rows the reporting join drops, per race and missing dimension.
WITH pr AS (
  SELECT r.* FROM raw_results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
t AS (
  SELECT r.raceId,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM raw_races x WHERE x.raceId = r.raceId AND x.file_date = r.file_date) THEN 'race'
      WHEN NOT EXISTS (SELECT 1 FROM raw_races x JOIN raw_circuits c ON c.circuitId = x.circuitId AND c.file_date = x.file_date
                       WHERE x.raceId = r.raceId AND x.file_date = r.file_date) THEN 'circuit'
      WHEN NOT EXISTS (SELECT 1 FROM raw_drivers x WHERE x.driverId = r.driverId AND x.file_date = r.file_date) THEN 'driver'
      WHEN NOT EXISTS (SELECT 1 FROM raw_constructors x WHERE x.constructorId = r.constructorId AND x.file_date = r.file_date) THEN 'constructor'
    END AS missing
  FROM pr r
)
SELECT raceId AS race_id, missing, count(*) AS dropped_rows FROM t WHERE missing IS NOT NULL GROUP BY ALL
