-- Head-to-head against the single teammate, per season, team and driver.
WITH pr AS (
  SELECT r.* FROM raw_results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races)),
d AS (SELECT DISTINCT * FROM pr WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL),
p AS (SELECT lr.year AS race_year, d.raceId, d.constructorId, d.driverId, min(d.positionOrder) AS place
      FROM d JOIN lr ON lr.raceId = d.raceId GROUP BY ALL),
duel AS (SELECT * FROM p WHERE (SELECT count(*) FROM p q WHERE q.raceId = p.raceId AND q.constructorId = p.constructorId) = 2),
pairs AS (SELECT a.race_year, a.constructorId, a.driverId, b.driverId AS mate, a.place < b.place AS ahead
          FROM duel a JOIN duel b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId <> b.driverId)
SELECT race_year, constructorId AS constructor_id, driverId AS driver_id, count(*) AS duels,
       count(*) FILTER (WHERE ahead) AS ahead, count(DISTINCT mate) AS teammates
FROM pairs GROUP BY ALL
