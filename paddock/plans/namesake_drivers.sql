-- Display names shared by several driver ids in the latest drivers snapshot.
SELECT struct_extract(name, 'forename') || ' ' || struct_extract(name, 'surname') AS driver_name,
       count(DISTINCT driverId) AS ids
FROM raw_drivers WHERE file_date = (SELECT max(file_date) FROM raw_drivers)
GROUP BY 1 HAVING driver_name IS NOT NULL AND count(DISTINCT driverId) >= 2
