-- Every source system's normalised external id with its unit and ancestors.
WITH u AS (
  SELECT u.unit_id, u.level, u.parent_id, p.parent_id AS grand FROM org_units u LEFT JOIN org_units p ON p.unit_id = u.parent_id
), x AS (SELECT unit_id, unnest(external_ids) AS e FROM org_units)
SELECT DISTINCT x.e.source_id AS source_id, upper(trim(x.e.external_id)) AS external_id, u.unit_id, u.level,
       CASE u.level WHEN 'division' THEN u.unit_id WHEN 'department' THEN u.parent_id END AS division_id,
       CASE u.level WHEN 'company' THEN u.unit_id WHEN 'division' THEN u.parent_id WHEN 'department' THEN u.grand END AS company_id
FROM x JOIN u ON u.unit_id = x.unit_id WHERE x.e.external_id IS NOT NULL
