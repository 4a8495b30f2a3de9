-- Daily distance and engine hours from readings received at most 48 hours after creation.
WITH r AS (
  SELECT DISTINCT ON (vin, created_at) vin, created_at, odometer_m, engine_hours FROM vehicle_status
  WHERE received_at <= created_at + INTERVAL 48 HOUR AND odometer_m > 0
)
SELECT vin, CAST(created_at AS DATE) AS day, count(*) AS readings,
       CAST(round(CAST(arg_max(odometer_m, created_at) - arg_min(odometer_m, created_at) AS DECIMAL(20, 3)) * 0.001, 2) AS DOUBLE) AS km,
       max(engine_hours) - min(engine_hours) AS engine_hours
FROM r GROUP BY vin, CAST(created_at AS DATE)
