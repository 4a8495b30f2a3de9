-- First, middle and last name of each current employee.
WITH emp AS (
  SELECT * FROM (SELECT trim(employee_id) AS eid, nullif(trim(full_name), '') AS nm,
                        row_number() OVER (PARTITION BY trim(employee_id) ORDER BY extracted_at DESC) AS rn
                 FROM employees WHERE trim(employee_id) <> '') WHERE rn = 1
), w AS (SELECT eid, nm, string_split(nm, ' ') AS ws FROM emp)
SELECT eid AS employee_id, ws[1] AS first_name,
       CASE WHEN len(ws) >= 3 THEN array_to_string(ws[2:len(ws) - 1], ' ') END AS middle_name,
       CASE WHEN len(ws) >= 2 THEN ws[len(ws)] END AS last_name
FROM w
