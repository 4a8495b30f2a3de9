-- Employees and hours per month for the three reported sick-leave kinds.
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
, s AS (
  SELECT emp, CAST(date_trunc('month', work_date) AS DATE) AS month, coalesce(l.qty, 0) AS qty,
         CASE WHEN trim(l.time_code) IN ('SYKM', 'SYKA') THEN 'short_certified' WHEN trim(l.time_code) = 'SYKL' THEN 'long_certified'
              WHEN trim(l.time_code) = 'SYKE' THEN 'self_reported' END AS leave_type
  FROM lines
), grid AS (
  SELECT CAST(m AS DATE) AS month, k.leave_type
  FROM generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) g(m),
       (VALUES ('short_certified'), ('long_certified'), ('self_reported')) k(leave_type)
), agg AS (
  SELECT month, leave_type, count(DISTINCT emp) AS employees, sum(qty) AS hours FROM s WHERE leave_type IS NOT NULL GROUP BY ALL
)
SELECT g.month, g.leave_type, coalesce(a.employees, 0) AS employees, CAST(coalesce(a.hours, 0) AS DECIMAL(20, 4)) AS hours
FROM grid g LEFT JOIN agg a ON a.month = g.month AND a.leave_type = g.leave_type
