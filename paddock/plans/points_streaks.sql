-- Longest run of consecutive scoring races per driver.
WITH pr AS (
  SELECT r.* FROM raw_results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races)),
pr2 AS (SELECT * FROM pr WHERE raceId IS NOT NULL AND driverId IS NOT NULL),
rc AS (SELECT pr2.driverId, pr2.raceId, any_value(lr.date) AS date, coalesce(sum(pr2.points), 0) > 0 AS scored
       FROM pr2 JOIN lr ON lr.raceId = pr2.raceId GROUP BY pr2.driverId, pr2.raceId),
s AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY date NULLS LAST, raceId) AS i FROM rc),
sc AS (SELECT *, i - row_number() OVER (PARTITION BY driverId ORDER BY i) AS run FROM s WHERE scored),
runs AS (SELECT driverId, run, count(*) AS len, min(i) AS start_i, arg_min(raceId, i) AS start_race FROM sc GROUP BY ALL),
best AS (SELECT driverId, arg_max(len, (len, -start_i)) AS longest, arg_max(start_race, (len, -start_i)) AS start_race
         FROM runs GROUP BY driverId),
tot AS (SELECT driverId, count(*) AS races FROM s GROUP BY driverId)
SELECT tot.driverId AS driver_id, tot.races, coalesce(best.longest, 0) AS longest_streak, best.start_race AS streak_start_race
FROM tot LEFT JOIN best ON best.driverId = tot.driverId
