-- One row per (vin, created_at) with the values of its earliest delivery.
SELECT feed, vin, created_at, received_at, trigger_type, odometer_m, engine_hours, fuel_level_pct, wheel_speed,
       tacho_speed, latitude, longitude
FROM (
  SELECT feed, vin, created_at, received_at, trigger_type, odometer_m, engine_hours, fuel_level_pct, wheel_speed,
         tacho_speed, position.latitude AS latitude, position.longitude AS longitude,
         row_number() OVER (PARTITION BY vin, created_at ORDER BY received_at) AS rn
  FROM vehicle_status) WHERE rn = 1
