-- Raw race rows whose date and time do not form a timestamp.
SELECT DISTINCT raceId, year, date, time, file_date,
       CASE WHEN time IS NULL OR time = '\N' THEN 'missing' ELSE 'invalid' END AS reason
FROM raw_races
WHERE try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') IS NULL
