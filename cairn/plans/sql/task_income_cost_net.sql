-- Income, cost and net per project task and period for period, year-to-date and accumulated amounts.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, project_number, task_number, account, period
                                 ORDER BY updated_at DESC) AS rn
    FROM ledger_balances WHERE feed = 'task_account') WHERE rn = 1
), g AS (
  SELECT company_id, project_number, task_number, period,
    max(amount_period) FILTER (WHERE account < 4000) AS pi, max(amount_period) FILTER (WHERE account >= 4000) AS pc,
    max(amount_ytd) FILTER (WHERE account < 4000) AS yi, max(amount_ytd) FILTER (WHERE account >= 4000) AS yc,
    max(amount_acc) FILTER (WHERE account < 4000) AS ai, max(amount_acc) FILTER (WHERE account >= 4000) AS ac
  FROM cur GROUP BY ALL
)
SELECT company_id, project_number, task_number, period,
  CAST(pi AS DECIMAL(20, 4)) AS period_income, CAST(pc AS DECIMAL(20, 4)) AS period_cost, CAST(pi - pc AS DECIMAL(20, 4)) AS period_net,
  CAST(yi AS DECIMAL(20, 4)) AS ytd_income, CAST(yc AS DECIMAL(20, 4)) AS ytd_cost, CAST(yi - yc AS DECIMAL(20, 4)) AS ytd_net,
  CAST(ai AS DECIMAL(20, 4)) AS acc_income, CAST(ac AS DECIMAL(20, 4)) AS acc_cost, CAST(ai - ac AS DECIMAL(20, 4)) AS acc_net
FROM g
