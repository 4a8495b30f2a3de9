-- Department intervals joined to overlapping employment periods as half-open spans.
WITH emp2 AS (
  SELECT * FROM (SELECT *, trim(employee_id) AS eid,
                        row_number() OVER (PARTITION BY trim(employee_id) ORDER BY extracted_at DESC) AS rn
                 FROM employees WHERE trim(employee_id) <> '') WHERE rn = 1
), au2 AS (
  SELECT eid, f.field_id AS fid, unnest(f.audit) AS a FROM (SELECT eid, unnest(fields) AS f FROM emp2)
), dept2 AS (
  SELECT upper(trim(x.external_id)) AS k, min(unit_id) AS unit_id
  FROM (SELECT unit_id, unnest(external_ids) AS x FROM org_units WHERE level = 'department') WHERE x.source_id = 1
  GROUP BY 1
), iv2 AS (
  SELECT eid, CASE fid WHEN '8' THEN 'department' WHEN '1046' THEN 'group' ELSE 'contract_type' END AS attribute,
    CASE WHEN fid = '8' AND d.unit_id IS NOT NULL THEN CAST(d.unit_id AS VARCHAR) ELSE trim(a.value) END AS value,
    CASE WHEN regexp_matches(trim(a.valid_from), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(trim(a.valid_from), '%Y-%m-%d') AS DATE) END AS vf,
    CASE WHEN a.valid_to IS NULL OR trim(a.valid_to) IN ('', '9999-12-31') THEN DATE '9999-12-31'
         WHEN regexp_matches(trim(a.valid_to), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(trim(a.valid_to), '%Y-%m-%d') AS DATE) END AS vt
  FROM au2 LEFT JOIN dept2 d ON au2.fid = '8' AND d.k = upper(trim(au2.a.value))
  WHERE a.timeline = '1' AND fid IN ('8', '1046', '1051')
), g AS (
  SELECT *, sum(CASE WHEN pm IS NULL OR vf > pm THEN 1 ELSE 0 END)
              OVER (PARTITION BY eid, attribute, value ORDER BY vf, coalesce(vt, DATE '9999-12-31') ROWS UNBOUNDED PRECEDING) AS grp
  FROM (SELECT *, max(coalesce(vt, DATE '9999-12-31')) OVER (PARTITION BY eid, attribute, value
          ORDER BY vf, coalesce(vt, DATE '9999-12-31') ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
        FROM iv2 WHERE vf IS NOT NULL)
), m AS (
  SELECT eid, attribute, value, min(vf) AS valid_from, max(coalesce(vt, DATE '9999-12-31')) AS mx FROM g GROUP BY eid, attribute, value, grp
)
, emp AS (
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
), periods AS (SELECT * FROM r WHERE is_joiner OR is_leaver), di AS (
  SELECT eid AS employee_id, value AS department, valid_from, CASE WHEN mx <> DATE '9999-12-31' THEN mx END AS valid_to
  FROM m WHERE attribute = 'department'
), sp AS (
  SELECT di.*, least(valid_from, coalesce(valid_to, DATE '2025-06-30')) AS s1,
         greatest(valid_from, coalesce(valid_to, DATE '2025-06-30')) AS e1 FROM di
), pp AS (
  SELECT p.*, least(start_date, coalesce(end_date, DATE '2025-06-30')) AS s2,
         greatest(start_date, coalesce(end_date, DATE '2025-06-30')) AS e2 FROM periods p
)
SELECT sp.employee_id, sp.department, sp.valid_from, sp.valid_to, pp.start_date AS period_start, pp.end_date AS period_end,
       pp.is_joiner, pp.is_leaver
FROM sp LEFT JOIN pp ON pp.employee_id = sp.employee_id AND (sp.s1 = pp.s2 OR (sp.s1 < pp.e2 AND pp.s2 < sp.e1))
