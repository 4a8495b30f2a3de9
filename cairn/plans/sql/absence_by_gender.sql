-- Distinct sick employees per day and combination, zero-filled over the sick-day range.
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
, sick AS (
  SELECT led.emp, led.work_date AS day, division_id, nullif(trim(l.project_number), '') AS project_number,
         l.time_code AS leave_code, upper(trim(e.gender)) AS gender
  FROM led LEFT JOIN emp e ON e.employee_id = led.emp
  WHERE tid IN ('301', '302', '303', '304', '305') AND led.work_date IS NOT NULL
), combos AS (SELECT DISTINCT division_id, project_number, leave_code, gender FROM sick),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM sick),
cnt AS (
  SELECT day, division_id, project_number, leave_code, gender, count(DISTINCT emp) AS n FROM sick GROUP BY ALL
)
SELECT d.day, c.division_id, c.project_number, c.leave_code, c.gender, coalesce(n.n, 0) AS sick_employees
FROM combos c CROSS JOIN days d
LEFT JOIN cnt n ON n.day = d.day AND n.division_id IS NOT DISTINCT FROM c.division_id
  AND n.project_number IS NOT DISTINCT FROM c.project_number AND n.leave_code IS NOT DISTINCT FROM c.leave_code
  AND n.gender IS NOT DISTINCT FROM c.gender
