-- HR employees outside the foreign crew group, plus payroll-only people flagged external.
WITH emp AS (
  SELECT * FROM (SELECT *, trim(employee_id) AS eid,
                        row_number() OVER (PARTITION BY trim(employee_id) ORDER BY extracted_at DESC) AS rn
                 FROM employees WHERE trim(employee_id) <> '') WHERE rn = 1
), v AS (
  SELECT eid, full_name, gender, collar, company_id,
    (SELECT f.value FROM unnest(fields) t(f) WHERE f.field_id = '1046' LIMIT 1) AS grp,
    (SELECT f.value FROM unnest(fields) t(f) WHERE f.field_id = '8' LIMIT 1) AS dept,
    (SELECT f.value FROM unnest(fields) t(f) WHERE f.field_id = '37' LIMIT 1) AS hire,
    (SELECT f.value FROM unnest(fields) t(f) WHERE f.field_id = '38' LIMIT 1) AS term,
    (SELECT f.value FROM unnest(fields) t(f) WHERE f.field_id = '1051' LIMIT 1) AS contract_type
  FROM emp
), dept AS (
  SELECT upper(trim(x.external_id)) AS k, min(unit_id) AS unit_id, min(parent_id) AS division_id
  FROM (SELECT unit_id, parent_id, unnest(external_ids) AS x FROM org_units WHERE level = 'department')
  WHERE x.source_id = 1 GROUP BY 1
), hrp AS (
  SELECT eid AS employee_id, trim(full_name) AS full_name, upper(gender) AS gender, collar, company_id,
         d.unit_id AS department_id, d.division_id,
         CASE WHEN regexp_matches(trim(hire), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(trim(hire), '%Y-%m-%d') AS DATE) END AS hire_date,
         CASE WHEN regexp_matches(trim(term), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(trim(term), '%Y-%m-%d') AS DATE) END AS termination_date,
         contract_type, false AS is_external
  FROM v LEFT JOIN dept d ON d.k = upper(trim(v.dept))
  WHERE grp IS NOT NULL AND grp <> 'Foreign crew'
), ext AS (
  SELECT DISTINCT trim(employee_number) AS employee_id FROM payroll_lines
  WHERE NOT coalesce(is_deleted, false) AND coalesce(len(lines), 0) > 0 AND nullif(trim(employee_number), '') IS NOT NULL
    AND trim(employee_number) NOT IN (SELECT trim(employee_id) FROM employees WHERE trim(employee_id) <> '')
)
SELECT * FROM hrp
UNION ALL
SELECT employee_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true FROM ext
