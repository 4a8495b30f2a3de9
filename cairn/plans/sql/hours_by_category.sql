-- Hours per month, division and category over the full grid.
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
), emp AS (
  SELECT * FROM (
    SELECT trim(employee_id) AS employee_id, fields, gender,
           row_number() OVER (PARTITION BY trim(employee_id) ORDER BY extracted_at DESC) AS rn
    FROM employees WHERE trim(employee_id) <> '') WHERE rn = 1
), fld AS (SELECT employee_id, unnest(fields) AS f FROM emp),
aud AS (SELECT employee_id, unnest(f.audit) AS a FROM fld WHERE f.field_id = '8'),
iv AS (
  SELECT employee_id, a.value AS val, a.changed_at,
         CAST(try_strptime(a.valid_from, '%Y-%m-%d') AS DATE) AS vf,
         CASE WHEN a.valid_to IS NULL OR trim(a.valid_to) IN ('', '9999-12-31') THEN NULL
              ELSE CAST(try_strptime(trim(a.valid_to), '%Y-%m-%d') AS DATE) END AS vt
  FROM aud WHERE a.timeline = '1'
), dept AS (
  SELECT upper(trim(x.external_id)) AS k, unit_id AS dept, parent_id AS division
  FROM (SELECT unit_id, parent_id, unnest(external_ids) AS x FROM org_units WHERE level = 'department')
  WHERE x.source_id = 1
), pick AS (
  SELECT * FROM (
    SELECT k.emp, k.work_date, d.dept, d.division,
           row_number() OVER (PARTITION BY k.emp, k.work_date ORDER BY iv.vf DESC, iv.changed_at DESC NULLS LAST, iv.val) AS rn
    FROM (SELECT DISTINCT emp, work_date FROM lines) k
    JOIN iv ON iv.employee_id = k.emp AND k.work_date >= iv.vf AND (iv.vt IS NULL OR k.work_date <= iv.vt)
    LEFT JOIN dept d ON d.k = upper(trim(iv.val))) WHERE rn = 1
), led AS (
  SELECT l.*, trim(l.l.type_id) AS tid, p.dept AS department_id, p.division AS division_id
  FROM lines l LEFT JOIN pick p ON p.emp = l.emp AND p.work_date = l.work_date
)
, agg AS (
  SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, division_id,
         CASE WHEN tid = '102' THEN 'Ordinary' WHEN tid IN ('301', '302', '303', '304', '305') THEN 'Sick Leave'
              WHEN tid IN ('133', '134') THEN 'Overtime' ELSE 'Other' END AS category,
         sum(coalesce(l.qty, 0)) AS hours
  FROM led GROUP BY ALL
), grid AS (
  SELECT CAST(m AS DATE) AS month, d.unit_id AS division_id, c.category
  FROM generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) g(m),
       (SELECT unit_id FROM org_units WHERE level = 'division') d,
       (VALUES ('Ordinary'), ('Sick Leave'), ('Overtime'), ('Other')) c(category)
)
SELECT coalesce(g.month, a.month) AS month, coalesce(g.division_id, a.division_id) AS division_id,
       coalesce(g.category, a.category) AS category, CAST(coalesce(a.hours, 0) AS DECIMAL(20, 4)) AS hours
FROM grid g FULL OUTER JOIN agg a ON g.month = a.month AND g.division_id = a.division_id AND g.category = a.category
