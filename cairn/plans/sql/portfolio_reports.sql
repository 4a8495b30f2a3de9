-- Month and year-to-date portfolio measures per project and period.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, project_number, measure, period
                                 ORDER BY updated_at DESC) AS rn
    FROM ledger_balances WHERE feed = 'portfolio') WHERE rn = 1
), v AS (
  SELECT *, period // 100 AS yr, (period % 100 BETWEEN 1 AND 12) AS ok FROM cur
), m AS (
  SELECT company_id, project_number, measure, period, amount_ytd,
         CASE WHEN NOT ok THEN NULL
              WHEN lag(period) OVER w IS NULL THEN amount_ytd
              ELSE amount_ytd - lag(amount_ytd) OVER w END AS month_amount
  FROM v WINDOW w AS (PARTITION BY company_id, project_number, measure, yr, ok ORDER BY period)
), w AS (
  SELECT company_id, project_number, period,
    max(CASE WHEN measure = 'income' THEN month_amount END) AS income,
    max(CASE WHEN measure = 'contribution' THEN month_amount END) AS contribution,
    max(CASE WHEN measure = 'ebit' THEN month_amount END) AS ebit,
    max(CASE WHEN measure = 'estimate' THEN month_amount END) AS estimate,
    max(CASE WHEN measure = 'income' THEN amount_ytd END) AS income_ytd,
    max(CASE WHEN measure = 'contribution' THEN amount_ytd END) AS contribution_ytd,
    max(CASE WHEN measure = 'ebit' THEN amount_ytd END) AS ebit_ytd
  FROM m GROUP BY ALL
)
SELECT company_id, project_number, period,
  CASE WHEN period % 100 BETWEEN 1 AND 12 THEN make_date(period // 100, period % 100, 1) END AS period_date,
  CAST(income AS DECIMAL(20, 4)) AS income, CAST(contribution AS DECIMAL(20, 4)) AS contribution,
  CAST(income - contribution AS DECIMAL(20, 4)) AS cost, CAST(ebit AS DECIMAL(20, 4)) AS ebit,
  CAST(estimate AS DECIMAL(20, 4)) AS estimate, CAST(income_ytd AS DECIMAL(20, 4)) AS income_ytd,
  CAST(income_ytd - contribution_ytd AS DECIMAL(20, 4)) AS cost_ytd, CAST(ebit_ytd AS DECIMAL(20, 4)) AS ebit_ytd,
  CASE WHEN estimate IS NULL OR estimate = 0 THEN 0.0
       ELSE CAST(round(CAST(ebit AS DECIMAL(38, 10)) * 100 / CAST(estimate AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS ebit_pct
FROM w
