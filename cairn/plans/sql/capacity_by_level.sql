-- Distinct people x 22 per month at division, department and project level, stacked.
WITH emp AS (
  SELECT * FROM (SELECT *, trim(employee_id) AS eid,
                        row_number() OVER (PARTITION BY trim(employee_id) ORDER BY extracted_at DESC) AS rn
                 FROM employees WHERE trim(employee_id) <> '') WHERE rn = 1
), fl AS (SELECT eid, unnest(fields) AS f FROM emp),
au AS (SELECT eid, f.field_id AS fid, unnest(f.audit) AS a FROM fl),
ev AS (
  SELECT DISTINCT eid, fid, CAST(try_strptime(trim(a.value), '%Y-%m-%d') AS DATE) AS d
  FROM au WHERE a.timeline = '1' AND fid IN ('37', '38') AND regexp_matches(trim(a.value), '^\d{4}-\d{2}-\d{2}$')
), h AS (SELECT eid, d FROM ev WHERE fid = '37' AND d IS NOT NULL),
t AS (SELECT eid, d FROM ev WHERE fid = '38' AND d IS NOT NULL),
s AS (
  SELECT eid, d, true AS joiner FROM h
  UNION
  SELECT eid, d + 1, false FROM t WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.eid = t.eid AND h.d = t.d + 1)
), nx AS (
  SELECT s.*,
    (SELECT min(t.d) FROM t WHERE t.eid = s.eid AND t.d > s.d) AS nt,
    (SELECT min(h.d) FROM h WHERE h.eid = s.eid AND h.d > s.d) AS nh,
    (SELECT nullif(trim(f.value), '') IS NULL FROM fl WHERE fl.eid = s.eid AND f.field_id = '38' LIMIT 1) AS term_blank
  FROM s
), r AS (
  SELECT eid AS employee_id, d AS start_date,
    CASE WHEN nt IS NOT NULL AND (nh IS NULL OR nt < nh) THEN nt WHEN nh IS NOT NULL THEN nh - 1 END AS end_date,
    joiner AS is_joiner,
    CASE WHEN nt IS NOT NULL AND (nh IS NULL OR nt < nh) THEN true WHEN nh IS NOT NULL THEN false
         ELSE (NOT joiner AND coalesce(term_blank, true)) END AS is_leaver
  FROM nx
), periods AS (SELECT * FROM r WHERE is_joiner OR is_leaver), dept AS (
  SELECT upper(trim(x.external_id)) AS k, min(unit_id) AS unit_id, min(parent_id) AS division_id
  FROM (SELECT unit_id, parent_id, unnest(external_ids) AS x FROM org_units WHERE level = 'department')
  WHERE x.source_id = 1 GROUP BY 1
), iv AS (
  SELECT eid, a.value AS val, a.changed_at,
    CASE WHEN regexp_matches(trim(a.valid_from), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(trim(a.valid_from), '%Y-%m-%d') AS DATE) END AS vf,
    CASE WHEN a.valid_to IS NULL OR trim(a.valid_to) IN ('', '9999-12-31') THEN NULL
         ELSE CAST(try_strptime(trim(a.valid_to), '%Y-%m-%d') AS DATE) END AS vt
  FROM au WHERE a.timeline = '1' AND fid = '8'
), days AS (
  SELECT employee_id AS eid, CAST(unnest(generate_series(greatest(start_date, DATE '2024-01-01'),
           least(coalesce(end_date, DATE '2025-06-30'), DATE '2025-06-30'), INTERVAL 1 DAY)) AS DATE) AS day,
         start_date, end_date, is_joiner, is_leaver
  FROM periods WHERE greatest(start_date, DATE '2024-01-01') <= least(coalesce(end_date, DATE '2025-06-30'), DATE '2025-06-30')
), dd AS (
  SELECT eid, day, bool_or(is_joiner AND day = start_date) AS is_joiner_day,
         bool_or(coalesce(is_leaver AND day = end_date, false)) AS is_leaver_day
  FROM days GROUP BY eid, day
), pick AS (
  SELECT * FROM (
    SELECT dd.eid, dd.day, d.unit_id AS department_id, d.division_id,
           row_number() OVER (PARTITION BY dd.eid, dd.day ORDER BY iv.vf DESC, iv.changed_at DESC NULLS LAST, iv.val) AS rn
    FROM dd JOIN iv ON iv.eid = dd.eid AND dd.day >= iv.vf AND (iv.vt IS NULL OR dd.day <= iv.vt)
    LEFT JOIN dept d ON d.k = upper(trim(iv.val))) WHERE rn = 1
), status AS (
  SELECT dd.eid AS employee_id, dd.day, p.department_id, p.division_id, upper(trim(e.gender)) AS gender, e.collar,
    coalesce((SELECT f.value FROM unnest(e.fields) t(f) WHERE f.field_id = '1051' LIMIT 1) = 'Apprentice', false) AS is_apprentice,
    coalesce((SELECT f.value FROM unnest(e.fields) t(f) WHERE f.field_id = '1051' LIMIT 1) = 'Temporary', false) AS is_temporary,
    dd.is_joiner_day, dd.is_leaver_day
  FROM dd LEFT JOIN pick p ON p.eid = dd.eid AND p.day = dd.day JOIN emp e ON e.eid = dd.eid
)
, cur AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC,
             try_cast(modified_at AS TIMESTAMPTZ) DESC NULLS LAST, modified_at DESC NULLS LAST) AS rn
    FROM payroll_lines p) WHERE rn = 1
), pl AS (
  SELECT trim(employee_number) AS emp, CAST(try_strptime(substr(trans_date, 1, 10), '%Y-%m-%d') AS DATE) AS wd,
         nullif(trim(l.project_number), '') AS project
  FROM (SELECT *, unnest(lines) AS l FROM cur WHERE NOT coalesce(is_deleted, false) AND lines IS NOT NULL
        AND nullif(trim(employee_number), '') IS NOT NULL)
), st AS (SELECT * FROM status WHERE department_id IS NOT NULL),
u AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, 'division' AS level, CAST(division_id AS VARCHAR) AS unit,
         count(DISTINCT employee_id) AS people FROM st WHERE division_id IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT CAST(date_trunc('month', day) AS DATE), 'department', CAST(department_id AS VARCHAR), count(DISTINCT employee_id)
  FROM st GROUP BY 1, 2, 3
  UNION ALL
  SELECT CAST(date_trunc('month', wd) AS DATE), 'project', project, count(DISTINCT emp)
  FROM pl WHERE project IS NOT NULL AND wd IS NOT NULL GROUP BY 1, 2, 3
)
SELECT month, level, unit, people, people * 22 AS possible_workdays FROM u WHERE people > 0
