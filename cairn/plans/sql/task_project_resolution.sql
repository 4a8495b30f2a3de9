-- Longest numeric prefix of each task code that is a project of the same company.
WITH p AS (SELECT DISTINCT company_id, trim(project_number) AS project FROM ledger_balances
           WHERE feed = 'project_account' AND project_number IS NOT NULL),
c AS (SELECT DISTINCT company_id, nullif(trim(l.task_number), '') AS task_number
      FROM (SELECT company_id, unnest(lines) AS l FROM payroll_lines) WHERE nullif(trim(l.task_number), '') IS NOT NULL),
hit AS (
  SELECT c.company_id, c.task_number, max(n) AS n
  FROM c, (SELECT unnest([6, 5, 4, 3, 2]) AS n) k, p
  WHERE n <= length(c.task_number) AND regexp_matches(left(c.task_number, n), '^[0-9]+$')
    AND p.company_id = c.company_id AND p.project = left(c.task_number, n)
  GROUP BY 1, 2
)
SELECT c.company_id, c.task_number, left(c.task_number, h.n) AS project_number,
       CASE WHEN h.n IS NULL THEN c.task_number ELSE nullif(substr(c.task_number, h.n + 1), '') END AS production_code
FROM c LEFT JOIN hit h ON h.company_id = c.company_id AND h.task_number = c.task_number
