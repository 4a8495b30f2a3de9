-- Current state of each payroll record: latest extract, then latest modification instant.
SELECT record_id, employee_number, company_id, trans_date, modified_at, approved, is_deleted, extracted_at,
       CAST(coalesce(len(lines), 0) AS INTEGER) AS line_count
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC,
               try_cast(modified_at AS TIMESTAMPTZ) DESC NULLS LAST, modified_at DESC NULLS LAST) AS rn
      FROM payroll_lines) WHERE rn = 1
