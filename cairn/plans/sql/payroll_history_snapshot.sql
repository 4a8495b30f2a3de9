-- Payroll record versions: a batch opens a version when its modification instant beats every earlier batch.
WITH r AS (SELECT *, timezone('UTC', try_cast(modified_at AS TIMESTAMPTZ)) AS vt FROM payroll_lines),
pb AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id, extracted_at
                                              ORDER BY vt DESC NULLS LAST, modified_at DESC NULLS LAST) AS rn FROM r)
  WHERE rn = 1
), v AS (
  SELECT * FROM pb WHERE NOT EXISTS (
    SELECT 1 FROM pb e WHERE e.record_id = pb.record_id AND e.extracted_at < pb.extracted_at
      AND (pb.vt IS NULL OR e.vt >= pb.vt))
)
SELECT record_id, employee_number, company_id, trans_date, approved, is_deleted AS source_deleted, lines,
       vt AS valid_from, lead(vt) OVER (PARTITION BY record_id ORDER BY vt) AS valid_to,
       lead(vt) OVER (PARTITION BY record_id ORDER BY vt) IS NULL AS is_current
FROM v
