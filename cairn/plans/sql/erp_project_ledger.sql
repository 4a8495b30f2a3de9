-- Vouchers of the branch, as last changed, by month, project and account group.
WITH records AS (
  SELECT stream, fetched_at, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS r
  FROM erp_pages WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.data') = 'ARRAY' ELSE FALSE END
),
vouchers AS (
  SELECT r FROM records WHERE stream = 'voucher_rows'
  QUALIFY row_number() OVER (PARTITION BY r->>'$.id' ORDER BY TRY_CAST(r->>'$.changed' AS TIMESTAMP) DESC NULLS LAST, fetched_at DESC) = 1
),
groups AS (
  SELECT trim(r->>'$.accountNo') AS account_number, nullif(trim(r->>'$.accountGroup'), '') AS account_group FROM records WHERE stream = 'account_map'
  QUALIFY row_number() OVER (PARTITION BY trim(r->>'$.accountNo') ORDER BY fetched_at DESC) = 1
)
SELECT CAST(date_trunc('month', TRY_CAST(left(r->>'$.ledgerDate', 10) AS DATE)) AS DATE) AS month,
       nullif(trim(r->>'$.projectNo'), '') AS project_number, account_group, count(*) AS vouchers,
       CAST(sum(coalesce(TRY_CAST(r->>'$.amount' AS DECIMAL(20,4)), 0)) AS DECIMAL(20,4)) AS amount
FROM vouchers LEFT JOIN groups ON account_number = trim(r->>'$.accountNo')
WHERE TRY_CAST(left(r->>'$.ledgerDate', 10) AS DATE) IS NOT NULL
GROUP BY ALL
