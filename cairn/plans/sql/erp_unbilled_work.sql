-- Work, hours and invoices of the branch by project and month, and the work not yet invoiced so far.
WITH records AS (
  SELECT stream, parent_id, fetched_at, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS r
  FROM erp_pages WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.data') = 'ARRAY' ELSE FALSE END
),
latest AS (
  SELECT stream, trim(parent_id) AS parent_id, r FROM records WHERE r IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stream, r->>'$.id' ORDER BY fetched_at DESC) = 1
),
orders AS (
  SELECT r->>'$.id' AS id, nullif(trim(r->>'$.projectNo'), '') AS project_number, TRY_CAST(left(r->>'$.created', 10) AS DATE) AS day
  FROM latest WHERE stream = 'work_orders'
),
measures AS (
  SELECT o.project_number, o.day, TRY_CAST(l.r->>'$.quantity' AS DECIMAL(18,4)) * TRY_CAST(l.r->>'$.price' AS DECIMAL(18,4)) AS work_value, 0 AS hours, 0 AS invoiced
  FROM latest l JOIN orders o ON o.id = l.parent_id WHERE l.stream = 'work_order_rows'
  UNION ALL
  SELECT nullif(trim(r->>'$.projectNo'), ''), TRY_CAST(left(r->>'$.date', 10) AS DATE), 0, TRY_CAST(r->>'$.hours' AS DECIMAL(20,4)), 0
  FROM latest WHERE stream = 'booked_hours'
  UNION ALL
  SELECT nullif(trim(r->>'$.projectNo'), ''), TRY_CAST(left(r->>'$.invoiceDate', 10) AS DATE), 0, 0, TRY_CAST(r->>'$.amount' AS DECIMAL(20,4))
  FROM latest WHERE stream = 'customer_invoices'
),
months AS (
  SELECT project_number, CAST(date_trunc('month', day) AS DATE) AS month, coalesce(sum(work_value), 0) AS work_value,
         coalesce(sum(hours), 0) AS hours, coalesce(sum(invoiced), 0) AS invoiced
  FROM measures WHERE day IS NOT NULL GROUP BY ALL
)
SELECT project_number, month, CAST(work_value AS DECIMAL(20,4)) AS work_value, CAST(hours AS DECIMAL(20,4)) AS hours,
       CAST(invoiced AS DECIMAL(20,4)) AS invoiced,
       CAST(sum(work_value - invoiced) OVER (PARTITION BY project_number ORDER BY month) AS DECIMAL(20,4)) AS unbilled
FROM months
