-- Share of unclassified entries per circuit and team, beside the team's share everywhere.
WITH pr AS (
  SELECT DISTINCT r.* FROM raw_results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m ON r.raceId = m.raceId AND r.file_date = m.fd
  WHERE constructorId IS NOT NULL
),
lr AS (SELECT DISTINCT raceId, circuitId FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races) AND circuitId IS NOT NULL),
e AS (SELECT circuitId, constructorId, position IS NULL AS lost FROM pr JOIN lr USING (raceId)),
t AS (SELECT constructorId, avg(lost::INT) AS team_rate FROM e GROUP BY ALL)
SELECT circuitId AS circuit_id, constructorId AS constructor_id, count(*) AS entries, count(*) FILTER (WHERE lost) AS unclassified,
       avg(lost::INT) AS rate, any_value(team_rate) AS team_rate, avg(lost::INT) - any_value(team_rate) AS excess
FROM e JOIN t USING (constructorId) GROUP BY circuitId, constructorId
