-- Totals per constructor id over the processed results.
WITH pr AS (
  SELECT r.* FROM raw_results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races)),
rows AS (SELECT DISTINCT * FROM pr WHERE raceId IS NOT NULL AND constructorId IS NOT NULL),
lc AS (SELECT * FROM raw_constructors WHERE file_date = (SELECT max(file_date) FROM raw_constructors)),
names AS (SELECT constructorId, CASE WHEN count(DISTINCT name) = 1 THEN max(name) END AS team
          FROM lc GROUP BY constructorId)
SELECT rows.constructorId AS constructor_id, any_value(names.team) AS team, count(*) AS entries,
       count(DISTINCT rows.raceId) AS races,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       sum(points) AS points, count(DISTINCT lr.year) AS seasons
FROM rows LEFT JOIN lr ON lr.raceId = rows.raceId LEFT JOIN names ON names.constructorId = rows.constructorId
GROUP BY rows.constructorId
