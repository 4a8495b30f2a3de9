-- Movements of accumulated liquidity and interim balances per series.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, company_id, unit_id, project_number, period
                                 ORDER BY updated_at DESC) AS rn
    FROM ledger_balances WHERE feed IN ('liquidity', 'interim')) WHERE rn = 1 AND period % 100 BETWEEN 1 AND 12
)
SELECT feed, company_id, unit_id, project_number, period, amount_acc,
       CAST(amount_acc - lag(amount_acc) OVER (PARTITION BY feed, company_id, unit_id, project_number ORDER BY period)
            AS DECIMAL(20, 4)) AS movement
FROM cur
