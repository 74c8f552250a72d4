-- Per delivery, races held by then of which a feed that covers their season has no rows yet.
WITH f AS (
  SELECT DISTINCT 'results' AS feed, raceId, file_date FROM raw_results UNION SELECT DISTINCT 'qualifying', raceId, file_date FROM raw_qualifying
  UNION SELECT DISTINCT 'lap_times', raceId, file_date FROM raw_lap_times UNION SELECT DISTINCT 'pit_stops', raceId, file_date FROM raw_pit_stops
),
due AS (
  SELECT DISTINCT r.file_date, r.raceId, n.feed, r.year FROM raw_races r, (VALUES ('results'), ('qualifying'), ('lap_times'), ('pit_stops')) n(feed)
  WHERE regexp_full_match(r.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND r.date <= r.file_date
)
SELECT file_date, raceId AS race_id, feed, (SELECT min(f.file_date) FROM f WHERE f.feed = due.feed AND f.raceId = due.raceId AND f.file_date > due.file_date) AS arrived
FROM due
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.feed = due.feed AND f.raceId = due.raceId AND f.file_date <= due.file_date)
  AND EXISTS (SELECT 1 FROM f JOIN raw_races o ON o.raceId = f.raceId AND o.file_date = due.file_date AND o.year = due.year
              WHERE f.feed = due.feed AND f.file_date <= due.file_date)
