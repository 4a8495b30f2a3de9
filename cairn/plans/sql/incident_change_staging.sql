-- Emissions of new or changed safety cases, keeping the first insert time.
WITH r AS (
  SELECT DISTINCT case_id, status, description, case_type.id AS tid, project.id AS pid, actions, extracted_at FROM incidents
), c AS (
  SELECT *, lag(struct_pack(status, description, tid, pid, actions)) OVER (PARTITION BY case_id ORDER BY extracted_at) AS prev,
            row_number() OVER (PARTITION BY case_id ORDER BY extracted_at) AS rn
  FROM r
), e AS (SELECT * FROM c WHERE rn = 1 OR struct_pack(status, description, tid, pid, actions) IS DISTINCT FROM prev)
SELECT case_id, status, description, min(extracted_at) OVER (PARTITION BY case_id) AS inserted_at,
       extracted_at AS updated_at,
       CASE WHEN extracted_at = min(extracted_at) OVER (PARTITION BY case_id) THEN 'new' ELSE 'changed' END AS change
FROM e
