-- Unclassified entries per season and cause.
WITH pr AS (
  SELECT DISTINCT r.* FROM raw_results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM raw_results GROUP BY raceId) m ON r.raceId = m.raceId AND r.file_date = m.fd
),
lr AS (SELECT DISTINCT raceId, year FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races) AND year IS NOT NULL),
st AS (SELECT DISTINCT statusId, status FROM raw_status WHERE file_date = (SELECT max(file_date) FROM raw_status)),
c AS (
  SELECT lr.year AS race_year, st.status AS cause, count(*) AS retirements
  FROM pr JOIN lr USING (raceId) LEFT JOIN st USING (statusId) WHERE position IS NULL GROUP BY ALL
)
SELECT race_year, cause, retirements, retirements / sum(retirements) OVER (PARTITION BY race_year) AS share FROM c
