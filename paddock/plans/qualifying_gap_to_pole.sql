-- Best qualifying lap per car and its gap to the fastest car of the race.
WITH pq AS (
  SELECT r.* FROM raw_qualifying r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_qualifying GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
d AS (SELECT DISTINCT * FROM pq),
t AS (SELECT qualifyId, raceId, driverId,
        least(
          CASE WHEN regexp_full_match(q1, '[0-9]+:[0-5][0-9]\.[0-9]{3}') THEN CAST(split_part(q1, ':', 1) AS BIGINT) * 60000 + CAST(split_part(split_part(q1, ':', 2), '.', 1) AS BIGINT) * 1000 + CAST(split_part(q1, '.', 2) AS BIGINT) END,
          CASE WHEN regexp_full_match(q2, '[0-9]+:[0-5][0-9]\.[0-9]{3}') THEN CAST(split_part(q2, ':', 1) AS BIGINT) * 60000 + CAST(split_part(split_part(q2, ':', 2), '.', 1) AS BIGINT) * 1000 + CAST(split_part(q2, '.', 2) AS BIGINT) END,
          CASE WHEN regexp_full_match(q3, '[0-9]+:[0-5][0-9]\.[0-9]{3}') THEN CAST(split_part(q3, ':', 1) AS BIGINT) * 60000 + CAST(split_part(split_part(q3, ':', 2), '.', 1) AS BIGINT) * 1000 + CAST(split_part(q3, '.', 2) AS BIGINT) END
        ) AS best_ms
      FROM d)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, best_ms,
       best_ms - min(best_ms) OVER (PARTITION BY raceId) AS gap_ms,
       CAST(rank() OVER (PARTITION BY raceId ORDER BY best_ms) AS INT) AS grid_rank
FROM t WHERE best_ms IS NOT NULL
