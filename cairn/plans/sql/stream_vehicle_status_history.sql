-- One row per (vin, created_at) from its earliest delivery.
SELECT vin, created_at, feed, trigger_type, odometer_m, engine_hours, fuel_level_pct, wheel_speed, received_at AS valid_from
FROM (SELECT *, row_number() OVER (PARTITION BY vin, created_at ORDER BY received_at) AS rn FROM vehicle_status)
WHERE rn = 1
