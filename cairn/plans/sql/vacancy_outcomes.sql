-- Listings of each vacancy (islands of overlapping or touching versions) and what became of its applications.
WITH versions AS (
  SELECT DISTINCT record_id AS vacancy_id, recorded_at, valid_to,
         greatest(recorded_at, coalesce(valid_to, TIMESTAMP '2025-07-01 00:00:00')) AS ended_at
  FROM office_records WHERE feed = 'vacancy'
),
marked AS (
  SELECT *, CASE WHEN recorded_at <= max(ended_at) OVER (PARTITION BY vacancy_id ORDER BY recorded_at, ended_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 0 ELSE 1 END AS opens
  FROM versions
),
islands AS (SELECT *, sum(opens) OVER (PARTITION BY vacancy_id ORDER BY recorded_at, ended_at ROWS UNBOUNDED PRECEDING) AS listing FROM marked),
listings AS (SELECT vacancy_id, listing, min(recorded_at) AS a, max(ended_at) AS b FROM islands GROUP BY ALL),
lengths AS (SELECT vacancy_id, count(*) AS listings, sum(epoch_us(b) - epoch_us(a)) / 86400e6 AS listed_days FROM listings GROUP BY ALL),
ends AS (
  SELECT vacancy_id, min(recorded_at)::DATE AS first_listed,
         CASE WHEN bool_and(valid_to IS NOT NULL) THEN arg_max(valid_to, recorded_at)::DATE END AS withdrawn_on
  FROM versions GROUP BY ALL
),
applications AS (
  SELECT record_id, vacancy_id FROM office_records WHERE feed = 'application'
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY recorded_at DESC) = 1
),
steps AS (SELECT application_id, lower(trim(status)) AS status, recorded_at FROM office_records WHERE feed = 'application_status'),
applied AS (
  SELECT vacancy_id, count(DISTINCT record_id) AS applications, count(DISTINCT record_id) FILTER (status = 'interview') AS interviewed,
         count(DISTINCT record_id) FILTER (status = 'hired') AS hired, min(recorded_at) FILTER (status = 'hired')::DATE AS first_hire
  FROM applications LEFT JOIN steps ON application_id = record_id GROUP BY ALL
)
SELECT vacancy_id, listings, listed_days, withdrawn_on, coalesce(applications, 0) AS applications, coalesce(interviewed, 0) AS interviewed,
       coalesce(hired, 0) AS hired, CAST(first_hire - first_listed AS INTEGER) AS days_to_hire
FROM lengths JOIN ends USING (vacancy_id) LEFT JOIN applied USING (vacancy_id)
