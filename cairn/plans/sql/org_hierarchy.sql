-- Departments with their division and company, plus divisions without departments.
WITH co AS (SELECT unit_id, name FROM org_units WHERE level = 'company'),
dv AS (SELECT unit_id, name, parent_id, is_active FROM org_units WHERE level = 'division'),
dp AS (SELECT unit_id, name, parent_id, is_active FROM org_units WHERE level = 'department')
SELECT co.unit_id AS company_id, co.name AS company_name, dv.unit_id AS division_id, dv.name AS division_name,
       dp.unit_id AS department_id, dp.name AS department_name, coalesce(dp.is_active, dv.is_active) AS is_active
FROM dv JOIN co ON co.unit_id = dv.parent_id LEFT JOIN dp ON dp.parent_id = dv.unit_id
