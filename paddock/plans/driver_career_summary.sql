-- Career totals per driver id over the processed results.
WITH pr AS (
  SELECT r.* FROM raw_results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races)),
rows AS (SELECT DISTINCT * FROM pr WHERE raceId IS NOT NULL AND driverId IS NOT NULL),
ld AS (SELECT * FROM raw_drivers WHERE file_date = (SELECT max(file_date) FROM raw_drivers)),
names AS (
  SELECT driverId,
         CASE WHEN count(DISTINCT (driverId, driverRef, number, code, dob, name, nationality, url)) = 1
              THEN max(struct_extract(name, 'forename') || ' ' || struct_extract(name, 'surname')) END AS driver_name
  FROM ld GROUP BY driverId
)
SELECT rows.driverId AS driver_id, any_value(names.driver_name) AS driver_name,
       count(DISTINCT rows.raceId) AS races,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       sum(points) AS points, count(DISTINCT lr.year) AS seasons,
       min(lr.year) AS first_year, max(lr.year) AS last_year
FROM rows LEFT JOIN lr ON lr.raceId = rows.raceId LEFT JOIN names ON names.driverId = rows.driverId
GROUP BY rows.driverId
