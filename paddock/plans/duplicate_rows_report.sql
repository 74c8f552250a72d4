-- Rows delivered more than once in the fact feeds.
SELECT 'results' AS feed, raceId, driverId, CAST(positionOrder AS BIGINT) AS seq, file_date, count(*) AS copies
FROM raw_results GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'pit_stops', raceId, driverId, CAST(stop AS BIGINT), file_date, count(*)
FROM (SELECT raceId, driverId, stop, lap, time, duration, milliseconds, file_date FROM raw_pit_stops)
GROUP BY raceId, driverId, stop, lap, time, duration, milliseconds, file_date HAVING count(*) >= 2
UNION ALL
SELECT 'lap_times', raceId, driverId, CAST(lap AS BIGINT), file_date, count(*)
FROM (SELECT raceId, driverId, lap, position, time, milliseconds, file_date FROM raw_lap_times)
GROUP BY raceId, driverId, lap, position, time, milliseconds, file_date HAVING count(*) >= 2
UNION ALL
SELECT 'qualifying', raceId, driverId, CAST(qualifyId AS BIGINT), file_date, count(*)
FROM (SELECT qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3, file_date FROM raw_qualifying)
GROUP BY qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3, file_date HAVING count(*) >= 2
