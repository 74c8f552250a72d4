-- Unclassified entries per season and team.
WITH pr AS (
  SELECT r.* FROM raw_results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races)),
d AS (SELECT DISTINCT * FROM pr WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL)
SELECT lr.year AS race_year, d.constructorId AS constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE d.position IS NULL) AS unclassified,
       count(*) FILTER (WHERE d.positionText = 'R') AS by_text,
       count(*) FILTER (WHERE d.position IS NULL) / count(*) AS rate
FROM d JOIN lr ON lr.raceId = d.raceId GROUP BY ALL
