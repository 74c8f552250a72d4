-- Every stop right behind a car that answers within five laps, found by looking at all pairs.
WITH l AS (
  SELECT raceId, driverId, lap, min(position) AS position FROM (
    SELECT DISTINCT t.* FROM raw_lap_times t JOIN (SELECT raceId, max(file_date) AS fd FROM raw_lap_times GROUP BY raceId) m ON t.raceId = m.raceId AND t.file_date = m.fd
  ) WHERE driverId IS NOT NULL AND lap IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT DISTINCT t.raceId, t.driverId, t.lap FROM raw_pit_stops t
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_pit_stops GROUP BY raceId) m ON t.raceId = m.raceId AND t.file_date = m.fd
  WHERE driverId IS NOT NULL AND lap IS NOT NULL
),
p AS (
  SELECT a.raceId, a.driverId AS attacker, d.driverId AS defender, a.lap AS attack,
         (SELECT min(n.lap) FROM s n WHERE n.raceId = a.raceId AND n.driverId = d.driverId AND n.lap > a.lap) AS reply
  FROM s a JOIN l b ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.lap = a.lap - 1
  JOIN l d ON d.raceId = a.raceId AND d.lap = a.lap - 1 AND d.position = b.position - 1
  WHERE NOT EXISTS (SELECT 1 FROM s x WHERE x.raceId = a.raceId AND x.driverId = d.driverId AND x.lap = a.lap)
)
SELECT p.raceId AS race_id, attacker AS attacker_id, defender AS defender_id, attack AS attack_lap, reply AS reply_lap,
       la.position < ld.position AS succeeded
FROM p LEFT JOIN l la ON la.raceId = p.raceId AND la.driverId = attacker AND la.lap = reply + 1
LEFT JOIN l ld ON ld.raceId = p.raceId AND ld.driverId = defender AND ld.lap = reply + 1
WHERE reply <= attack + 5
  AND NOT EXISTS (SELECT 1 FROM s x WHERE x.raceId = p.raceId AND x.driverId = attacker AND x.lap > attack AND x.lap <= reply)
