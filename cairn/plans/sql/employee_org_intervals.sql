-- Merged department, group and contract-type intervals per employee with an active flag.
WITH emp AS (
  SELECT * FROM (SELECT *, trim(employee_id) AS eid,
                        row_number() OVER (PARTITION BY trim(employee_id) ORDER BY extracted_at DESC) AS rn
                 FROM employees WHERE trim(employee_id) <> '') WHERE rn = 1
), au AS (
  SELECT eid, f.field_id AS fid, unnest(f.audit) AS a FROM (SELECT eid, unnest(fields) AS f FROM emp)
), dept AS (
  SELECT upper(trim(x.external_id)) AS k, min(unit_id) AS unit_id
  FROM (SELECT unit_id, unnest(external_ids) AS x FROM org_units WHERE level = 'department') WHERE x.source_id = 1
  GROUP BY 1
), iv AS (
  SELECT eid, CASE fid WHEN '8' THEN 'department' WHEN '1046' THEN 'group' ELSE 'contract_type' END AS attribute,
    CASE WHEN fid = '8' AND d.unit_id IS NOT NULL THEN CAST(d.unit_id AS VARCHAR) ELSE trim(a.value) END AS value,
    CASE WHEN regexp_matches(trim(a.valid_from), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(trim(a.valid_from), '%Y-%m-%d') AS DATE) END AS vf,
    CASE WHEN a.valid_to IS NULL OR trim(a.valid_to) IN ('', '9999-12-31') THEN DATE '9999-12-31'
         WHEN regexp_matches(trim(a.valid_to), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(trim(a.valid_to), '%Y-%m-%d') AS DATE) END AS vt
  FROM au LEFT JOIN dept d ON au.fid = '8' AND d.k = upper(trim(au.a.value))
  WHERE a.timeline = '1' AND fid IN ('8', '1046', '1051')
), g AS (
  SELECT *, sum(CASE WHEN pm IS NULL OR vf > pm THEN 1 ELSE 0 END)
              OVER (PARTITION BY eid, attribute, value ORDER BY vf, coalesce(vt, DATE '9999-12-31') ROWS UNBOUNDED PRECEDING) AS grp
  FROM (SELECT *, max(coalesce(vt, DATE '9999-12-31')) OVER (PARTITION BY eid, attribute, value
          ORDER BY vf, coalesce(vt, DATE '9999-12-31') ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
        FROM iv WHERE vf IS NOT NULL)
), m AS (
  SELECT eid, attribute, value, min(vf) AS valid_from, max(coalesce(vt, DATE '9999-12-31')) AS mx FROM g GROUP BY eid, attribute, value, grp
)
SELECT m.eid AS employee_id, attribute, value, valid_from,
       CASE WHEN mx <> DATE '9999-12-31' THEN mx END AS valid_to,
       (mx >= DATE '2025-06-30') AND NOT coalesce(upper(trim(e.status)) = 'TERMINATED', false) AS is_active
FROM m JOIN emp e ON e.eid = m.eid
