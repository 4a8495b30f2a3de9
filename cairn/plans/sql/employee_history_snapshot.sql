-- HR extract versions: a row opens a version when a tracked attribute differs from the previous one.
WITH r AS (
  SELECT DISTINCT trim(employee_id) AS employee_id, extracted_at, full_name, gender, collar, company_id, status, fields
  FROM employees WHERE trim(employee_id) <> ''
), c AS (
  SELECT *, lag(struct_pack(full_name, gender, collar, company_id, status, fields))
              OVER (PARTITION BY employee_id ORDER BY extracted_at) AS prev,
            row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at) AS rn
  FROM r
), v AS (
  SELECT * FROM c WHERE rn = 1 OR struct_pack(full_name, gender, collar, company_id, status, fields) IS DISTINCT FROM prev
)
SELECT employee_id, full_name, gender, collar, company_id, status, fields, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY employee_id ORDER BY extracted_at) AS valid_to,
       lead(extracted_at) OVER (PARTITION BY employee_id ORDER BY extracted_at) IS NULL AS is_current
FROM v
