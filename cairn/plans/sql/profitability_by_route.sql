-- Haulage totals and margin percentage per trimmed route (blank as NULL).
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC) AS rn
                 FROM work_order_lines) WHERE rn = 1
), m AS (
  SELECT nullif(trim(route), '') AS route, coalesce(quantity, 0) AS q, coalesce(price, 0) AS p,
         coalesce(settlement, 0) AS s, coalesce(price, 0) - (coalesce(settlement, 0) + 1.1 * coalesce(disposal_cost, 0)) AS mg
  FROM l
)
SELECT route, count(*) AS lines, CAST(sum(p * q) AS DECIMAL(38, 10)) AS total_price,
       CAST(sum(s * q) AS DECIMAL(38, 10)) AS total_settlement, CAST(sum(mg * q) AS DECIMAL(38, 10)) AS total_margin,
       CASE WHEN sum(s * q) <> 0 THEN CAST(sum(mg * q) AS DOUBLE) / CAST(sum(s * q) AS DOUBLE) * 100 END AS margin_pct
FROM m GROUP BY route
