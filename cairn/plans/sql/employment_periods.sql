-- Employment periods from hire and termination audit dates, joiners and leavers only.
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
)
SELECT * FROM r WHERE is_joiner OR is_leaver
