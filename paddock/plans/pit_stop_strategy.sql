-- Cars per number of stops, per season.
WITH pps AS (
  SELECT r.* FROM raw_pit_stops r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_pit_stops GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races)),
d AS (SELECT DISTINCT * FROM pps WHERE raceId IS NOT NULL AND driverId IS NOT NULL),
c AS (SELECT lr.year AS race_year, d.raceId, d.driverId, count(DISTINCT d.stop) AS stops
      FROM d JOIN lr ON lr.raceId = d.raceId GROUP BY lr.year, d.raceId, d.driverId)
SELECT race_year, stops, count(*) AS cars FROM c GROUP BY race_year, stops
