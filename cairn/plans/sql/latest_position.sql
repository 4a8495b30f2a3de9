-- Newest positioned reading of each registered vehicle.
WITH v AS (
  SELECT DISTINCT upper(trim(vin)) AS vin FROM vehicles WHERE vin IS NOT NULL AND trim(vin) <> ''
), r AS (
  SELECT upper(trim(s.vin)) AS vin, s.created_at, s.position.latitude AS latitude, s.position.longitude AS longitude,
         s.position.heading AS heading, s.position.position_at AS position_at, s.wheel_speed
  FROM vehicle_status s
  WHERE s.position IS NOT NULL AND s.position.latitude IS NOT NULL AND s.position.longitude IS NOT NULL
    AND s.position.position_at IS NOT NULL
)
SELECT vin, created_at, latitude, longitude, heading, position_at, wheel_speed FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.vin ORDER BY created_at DESC, latitude DESC, longitude DESC) AS rn
  FROM r WHERE r.vin IN (SELECT vin FROM v)) WHERE rn = 1
