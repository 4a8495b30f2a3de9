-- Overtime limit breaches per employee day, stated directly in SQL.
WITH cur AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC,
             try_cast(modified_at AS TIMESTAMPTZ) DESC NULLS LAST, modified_at DESC NULLS LAST) AS rn
    FROM payroll_lines p) WHERE rn = 1
), lines AS (
  SELECT trim(employee_number) AS emp, company_id,
         CAST(try_strptime(substr(trans_date, 1, 10), '%Y-%m-%d') AS DATE) AS work_date, unnest(lines) AS l
  FROM cur
  WHERE NOT coalesce(is_deleted, false) AND lines IS NOT NULL AND nullif(trim(employee_number), '') IS NOT NULL
), ot AS (
  SELECT emp, company_id, work_date, coalesce(l.qty, 0) AS qty FROM lines WHERE trim(l.type_id) IN ('133', '134')
), emp AS (
  SELECT * FROM (
    SELECT trim(employee_id) AS employee_id, fields,
           row_number() OVER (PARTITION BY trim(employee_id) ORDER BY extracted_at DESC) AS rn
    FROM employees WHERE trim(employee_id) <> '') WHERE rn = 1
), fld AS (
  SELECT employee_id, unnest(fields) AS f FROM emp
), aud AS (
  SELECT employee_id, unnest(f.audit) AS a FROM fld WHERE f.field_id = '8'
), iv AS (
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
    SELECT k.emp, k.work_date, d.division,
           row_number() OVER (PARTITION BY k.emp, k.work_date ORDER BY iv.vf DESC, iv.changed_at DESC NULLS LAST, iv.val) AS rn
    FROM (SELECT DISTINCT emp, work_date FROM ot) k
    JOIN iv ON iv.employee_id = k.emp AND k.work_date >= iv.vf AND (iv.vt IS NULL OR k.work_date <= iv.vt)
    LEFT JOIN dept d ON d.k = upper(trim(iv.val))) WHERE rn = 1
), daily AS (
  SELECT o.emp AS employee_number, p.division AS division_id, o.company_id, o.work_date, sum(o.qty) AS hours
  FROM ot o LEFT JOIN pick p ON p.emp = o.emp AND p.work_date = o.work_date
  GROUP BY ALL
), tot AS (
  SELECT *,
    sum(hours) OVER (PARTITION BY employee_number, division_id ORDER BY work_date
                     RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS t28,
    sum(hours) OVER (PARTITION BY employee_number, division_id, year(work_date) ORDER BY work_date
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tytd,
    CASE company_id WHEN 1 THEN 50 WHEN 2 THEN 40 END AS l28,
    CASE company_id WHEN 1 THEN 200 WHEN 2 THEN 300 END AS lytd
  FROM daily
)
SELECT employee_number, company_id, division_id, work_date, '28_day' AS breach_type,
       CAST(t28 AS DECIMAL(20, 4)) AS total_hours, l28 AS limit_hours
FROM tot WHERE t28 > l28
UNION ALL
SELECT employee_number, company_id, division_id, work_date, 'year_to_date' AS breach_type,
       CAST(tytd AS DECIMAL(20, 4)) AS total_hours, lytd AS limit_hours
FROM tot WHERE tytd > lytd
