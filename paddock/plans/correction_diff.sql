-- Result rows that changed between the two latest deliveries of a race.
WITH d AS (SELECT DISTINCT * FROM raw_results WHERE raceId IS NOT NULL),
dl AS (SELECT raceId, file_date, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS k
       FROM (SELECT DISTINCT raceId, file_date FROM d)),
pr AS (SELECT raceId, max(file_date) FILTER (WHERE k = 1) AS new_fd, max(file_date) FILTER (WHERE k = 2) AS old_fd
       FROM dl GROUP BY raceId HAVING count(*) FILTER (WHERE k <= 2) = 2),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, file_date
                                                   ORDER BY positionOrder NULLS LAST, constructorId, number, grid, position,
                                                            positionText, points, laps, time, milliseconds, fastestLap, rank,
                                                            fastestLapTime, fastestLapSpeed, statusId) AS o FROM d) WHERE o = 1),
o AS (SELECT one.* FROM one JOIN pr ON pr.raceId = one.raceId AND one.file_date = pr.old_fd),
n AS (SELECT one.* FROM one JOIN pr ON pr.raceId = one.raceId AND one.file_date = pr.new_fd)
SELECT coalesce(n.raceId, o.raceId) AS race_id, coalesce(n.driverId, o.driverId) AS driver_id,
       pr.old_fd AS old_file_date, pr.new_fd AS new_file_date,
       o.points AS old_points, n.points AS new_points, o.positionText AS old_position_text,
       n.positionText AS new_position_text,
       coalesce(CAST(n.points AS DOUBLE), 0) - coalesce(CAST(o.points AS DOUBLE), 0) AS points_delta
FROM o FULL JOIN n ON o.raceId = n.raceId AND o.driverId IS NOT DISTINCT FROM n.driverId
JOIN pr ON pr.raceId = coalesce(n.raceId, o.raceId)
WHERE NOT (o.constructorId IS NOT DISTINCT FROM n.constructorId AND o.number IS NOT DISTINCT FROM n.number
       AND o.grid IS NOT DISTINCT FROM n.grid AND o.position IS NOT DISTINCT FROM n.position
       AND o.positionText IS NOT DISTINCT FROM n.positionText AND o.positionOrder IS NOT DISTINCT FROM n.positionOrder
       AND o.points IS NOT DISTINCT FROM n.points AND o.laps IS NOT DISTINCT FROM n.laps
       AND o.time IS NOT DISTINCT FROM n.time AND o.milliseconds IS NOT DISTINCT FROM n.milliseconds
       AND o.fastestLap IS NOT DISTINCT FROM n.fastestLap AND o.rank IS NOT DISTINCT FROM n.rank
       AND o.fastestLapTime IS NOT DISTINCT FROM n.fastestLapTime AND o.fastestLapSpeed IS NOT DISTINCT FROM n.fastestLapSpeed
       AND o.statusId IS NOT DISTINCT FROM n.statusId AND o.raceId IS NOT DISTINCT FROM n.raceId
       AND o.driverId IS NOT DISTINCT FROM n.driverId)
