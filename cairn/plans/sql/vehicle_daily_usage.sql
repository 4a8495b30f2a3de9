-- Per vehicle and day: distance as last minus first odometer, engine hours, fuel, speed, last location.
WITH r AS (
  SELECT DISTINCT ON (vin, created_at) vin, created_at, CAST(created_at AS DATE) AS day, odometer_m, engine_hours,
         fuel_level_pct, wheel_speed, position.latitude AS lat, position.longitude AS lon
  FROM vehicle_status
), o AS (
  SELECT vin, day, count(*) AS readings,
         arg_max(odometer_m, created_at) AS last_odo, arg_min(odometer_m, created_at) AS first_odo,
         max(engine_hours) - min(engine_hours) AS engine_hours,
         avg(CASE WHEN engine_hours IS NOT NULL AND fuel_level_pct > 0 THEN fuel_level_pct END) AS avg_fuel_pct
  FROM r WHERE odometer_m > 0 GROUP BY vin, day
), a AS (
  SELECT vin, day, avg(CASE WHEN wheel_speed > 0 THEN wheel_speed END) AS avg_speed FROM r GROUP BY vin, day
), l AS (
  SELECT vin, day, arg_max(lat, created_at) AS last_latitude, arg_max(lon, created_at) AS last_longitude
  FROM r WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY vin, day
)
SELECT o.vin, o.day, o.readings,
       CAST(round(CAST(o.last_odo - o.first_odo AS DECIMAL(20, 3)) * 0.001, 2) AS DOUBLE) AS km,
       o.engine_hours, o.avg_fuel_pct, a.avg_speed, l.last_latitude, l.last_longitude
FROM o JOIN a USING (vin, day) LEFT JOIN l USING (vin, day)
