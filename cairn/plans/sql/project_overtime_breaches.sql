-- Overtime limit breaches per employee, project and company.
WITH cur AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC,
             try_cast(modified_at AS TIMESTAMPTZ) DESC NULLS LAST, modified_at DESC NULLS LAST) AS rn
    FROM payroll_lines p) WHERE rn = 1
), lines AS (
  SELECT record_id, trim(employee_number) AS emp, company_id,
         CAST(try_strptime(substr(trans_date, 1, 10), '%Y-%m-%d') AS DATE) AS work_date, unnest(lines) AS l
  FROM cur
  WHERE NOT coalesce(is_deleted, false) AND lines IS NOT NULL AND nullif(trim(employee_number), '') IS NOT NULL
)
, daily AS (
  SELECT emp AS employee_number, nullif(trim(l.project_number), '') AS project_number, company_id, work_date,
         sum(coalesce(l.qty, 0)) AS hours
  FROM lines WHERE trim(l.type_id) IN ('133', '134') AND nullif(trim(l.project_number), '') IS NOT NULL
  GROUP BY ALL
), tot AS (
  SELECT *,
    sum(hours) OVER (PARTITION BY employee_number, project_number, company_id ORDER BY work_date
                     RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS t28,
    sum(hours) OVER (PARTITION BY employee_number, project_number, company_id, year(work_date) ORDER BY work_date
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tytd,
    CASE company_id WHEN 1 THEN 50 WHEN 2 THEN 40 END AS l28,
    CASE company_id WHEN 1 THEN 200 WHEN 2 THEN 300 END AS lytd
  FROM daily
)
SELECT employee_number, project_number, company_id, work_date, '28_day' AS breach_type,
       CAST(t28 AS DECIMAL(20, 4)) AS total_hours, l28 AS limit_hours FROM tot WHERE t28 > l28
UNION ALL
SELECT employee_number, project_number, company_id, work_date, 'year_to_date', CAST(tytd AS DECIMAL(20, 4)), lytd
FROM tot WHERE tytd > lytd
