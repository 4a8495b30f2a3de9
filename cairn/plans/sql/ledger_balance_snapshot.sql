-- Ledger balance versions: every distinct update time of a key opens a version.
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY feed, company_id, unit_id, project_number, task_number, account, measure, period, updated_at
      ORDER BY amount_acc DESC NULLS LAST) AS rn FROM ledger_balances) WHERE rn = 1
)
SELECT feed, company_id, unit_id, project_number, task_number, account, measure, period, amount_period, amount_ytd,
       amount_acc, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM r
WINDOW w AS (PARTITION BY feed, company_id, unit_id, project_number, task_number, account, measure, period ORDER BY updated_at)
