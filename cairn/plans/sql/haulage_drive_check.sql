-- Billed hauls and driven distance per vehicle and day.
WITH days AS (SELECT min(CAST(created_at AS DATE)) AS first, max(CAST(created_at AS DATE)) AS last FROM vehicle_status),
raw AS (
  SELECT vin, CAST(created_at AS DATE) AS day, arg_max(odometer_m, created_at) - arg_min(odometer_m, created_at) AS metres
  FROM vehicle_status WHERE odometer_m > 0 GROUP BY ALL
), driven AS (SELECT upper(trim(vin)) AS vin, day, CAST(sum(metres) AS DOUBLE) / 1000 AS km FROM raw WHERE trim(vin) <> '' GROUP BY ALL),
lines AS (SELECT * FROM work_order_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC) = 1),
v AS (SELECT DISTINCT vehicle_id, upper(trim(vin)) AS vin FROM vehicles WHERE trim(vin) <> ''),
billed AS (
  SELECT vin, work_date AS day, count(*) AS hauls, CAST(sum(coalesce(CAST(price AS DECIMAL(18, 4)) * CAST(quantity AS DECIMAL(18, 4)), 0)) AS DECIMAL(38, 8)) AS billed
  FROM lines JOIN v USING (vehicle_id), days WHERE work_date BETWEEN first AND last GROUP BY ALL
)
SELECT vin, day, coalesce(hauls, 0) AS hauls, CAST(coalesce(billed, 0) AS DECIMAL(38, 8)) AS billed, km,
       CASE WHEN hauls IS NULL THEN 'Not billed' WHEN km IS NULL THEN 'No readings' WHEN km <= 0 THEN 'Not driven' ELSE 'Confirmed' END AS verdict
FROM billed FULL JOIN driven USING (vin, day) WHERE hauls IS NOT NULL OR km > 0
