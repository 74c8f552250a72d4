-- Periods in which a driver or team keeps its name and nationality, and the result rows in each.
WITH raw AS (
  SELECT 'driver' AS kind, driverId AS id, file_date, trim(name.forename || ' ' || name.surname, ' ') AS name, trim(nationality, ' ') AS nationality FROM raw_drivers
  UNION ALL SELECT 'team', constructorId, file_date, trim(name, ' '), trim(nationality, ' ') FROM raw_constructors
),
d AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS n FROM (SELECT DISTINCT file_date FROM raw)),
s AS (
  SELECT kind, id, n, file_date, name, nationality FROM raw JOIN d USING (file_date) WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kind, id, file_date ORDER BY name NULLS LAST, nationality NULLS LAST) = 1
),
c AS (
  SELECT *, coalesce(lag(n) OVER w = n - 1 AND lower(lag(name) OVER w) IS NOT DISTINCT FROM lower(name)
                     AND lower(lag(nationality) OVER w) IS NOT DISTINCT FROM lower(nationality), false) AS goes_on
  FROM s WINDOW w AS (PARTITION BY kind, id ORDER BY n)
),
g AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY kind, id ORDER BY n) AS period FROM c),
p AS (
  SELECT kind, id, period, arg_min(struct_pack(name := name, nationality := nationality), n) AS v, min(file_date)::DATE AS valid_from, max(n) + 1 AS ended
  FROM g GROUP BY kind, id, period
),
r AS (
  SELECT t.driverId, t.constructorId, x.date::DATE AS day FROM raw_results t
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m ON t.raceId = m.raceId AND t.file_date = m.fd
  JOIN (SELECT DISTINCT raceId, date FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races)
        AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) x ON x.raceId = t.raceId
)
SELECT kind, id, v.name AS name, v.nationality AS nationality, valid_from, d.file_date::DATE AS valid_to,
       (SELECT count(*) FROM r WHERE CASE kind WHEN 'driver' THEN driverId ELSE constructorId END = p.id
        AND (day >= valid_from OR period = 1) AND (d.file_date IS NULL OR day < d.file_date::DATE)) AS entries
FROM p LEFT JOIN d ON d.n = p.ended
