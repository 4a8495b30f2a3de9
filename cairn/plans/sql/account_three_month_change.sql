-- Project account balances with the accumulated change against exactly three months earlier.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, project_number, account, period
                                 ORDER BY updated_at DESC) AS rn
    FROM ledger_balances WHERE feed = 'project_account') WHERE rn = 1
), v AS (
  SELECT *, (period % 100 BETWEEN 1 AND 12) AS ok, (period // 100) * 12 + period % 100 - 1 AS idx FROM cur
)
SELECT c.company_id, c.project_number, c.account, c.period, c.account >= 4000 AS is_cost, c.amount_ytd, c.amount_acc,
       CAST(CASE WHEN c.ok AND p.period IS NOT NULL THEN coalesce(p.amount_acc, 0) ELSE 0 END AS DECIMAL(20, 4)) AS previous_acc,
       CAST(CASE WHEN c.ok AND p.period IS NOT NULL THEN c.amount_acc - coalesce(p.amount_acc, 0) ELSE 0 END AS DECIMAL(20, 4)) AS change_3m
FROM v c LEFT JOIN v p
  ON c.ok AND p.ok AND p.company_id = c.company_id AND p.project_number IS NOT DISTINCT FROM c.project_number
 AND p.account IS NOT DISTINCT FROM c.account AND p.idx = c.idx - 3
