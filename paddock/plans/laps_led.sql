-- Laps and races led per season and driver.
WITH plt AS (
  SELECT r.* FROM raw_lap_times r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_lap_times GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races)),
led AS (SELECT DISTINCT raceId, driverId, lap FROM plt WHERE position = 1)
SELECT lr.year AS race_year, led.driverId AS driver_id, count(*) AS laps_led, count(DISTINCT led.raceId) AS races_led
FROM led JOIN lr ON lr.raceId = led.raceId GROUP BY lr.year, led.driverId
