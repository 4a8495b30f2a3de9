-- Distinct employee groups with an MD5 key and current member counts, plus Unknown.
WITH g AS (
  SELECT DISTINCT nullif(trim(f.value), '') AS group_name
  FROM (SELECT unnest(fields) AS f FROM employees) WHERE f.field_id = '1046'
), names AS (SELECT group_name FROM g WHERE group_name IS NOT NULL UNION SELECT 'Unknown'),
emp AS (
  SELECT * FROM (SELECT trim(employee_id) AS eid, fields,
                        row_number() OVER (PARTITION BY trim(employee_id) ORDER BY extracted_at DESC) AS rn
                 FROM employees WHERE trim(employee_id) <> '') WHERE rn = 1
), mem AS (
  SELECT nullif(trim(f.value), '') AS group_name, count(DISTINCT eid) AS n
  FROM (SELECT eid, unnest(fields) AS f FROM emp) WHERE f.field_id = '1046' GROUP BY 1
)
SELECT md5(names.group_name) AS group_key, names.group_name, coalesce(mem.n, 0) AS employees
FROM names LEFT JOIN mem ON mem.group_name = names.group_name
