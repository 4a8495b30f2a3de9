-- Idle minutes from stationary ignition-on readings to the next reading of the same day.
WITH r AS (
  SELECT DISTINCT ON (vin, created_at) vin, created_at, CAST(created_at AS DATE) AS day, trigger_type, wheel_speed
  FROM vehicle_status
), n AS (
  SELECT *, lead(created_at) OVER (PARTITION BY vin, day ORDER BY created_at) AS nxt FROM r
)
SELECT vin, day, count(*) AS idle_starts,
       sum(CASE WHEN nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(created_at) >= 60000000
                THEN (epoch_us(nxt) - epoch_us(created_at)) / 60000000.0 ELSE 0 END) AS idle_minutes
FROM n WHERE trigger_type = 'IGNITION_ON' AND wheel_speed = 0
GROUP BY vin, day
