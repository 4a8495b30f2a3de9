-- Year-to-date portfolio values as a twelve-month matrix per project, year and measure.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, project_number, measure, period
                                 ORDER BY updated_at DESC) AS rn
    FROM ledger_balances WHERE feed = 'portfolio') WHERE rn = 1 AND period % 100 BETWEEN 1 AND 12
)
SELECT company_id, project_number, period // 100 AS year, measure,
  max(amount_ytd) FILTER (WHERE period % 100 = 1) AS jan, max(amount_ytd) FILTER (WHERE period % 100 = 2) AS feb,
  max(amount_ytd) FILTER (WHERE period % 100 = 3) AS mar, max(amount_ytd) FILTER (WHERE period % 100 = 4) AS apr,
  max(amount_ytd) FILTER (WHERE period % 100 = 5) AS may, max(amount_ytd) FILTER (WHERE period % 100 = 6) AS jun,
  max(amount_ytd) FILTER (WHERE period % 100 = 7) AS jul, max(amount_ytd) FILTER (WHERE period % 100 = 8) AS aug,
  max(amount_ytd) FILTER (WHERE period % 100 = 9) AS sep, max(amount_ytd) FILTER (WHERE period % 100 = 10) AS oct,
  max(amount_ytd) FILTER (WHERE period % 100 = 11) AS nov, max(amount_ytd) FILTER (WHERE period % 100 = 12) AS "dec"
FROM cur GROUP BY ALL
