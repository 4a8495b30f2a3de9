-- Newest positioned reading per normalised VIN over all readings.
SELECT vin, created_at, latitude, longitude, heading, position_at FROM (
  SELECT upper(trim(vin)) AS vin, created_at, position.latitude AS latitude, position.longitude AS longitude,
         position.heading AS heading, position.position_at AS position_at,
         row_number() OVER (PARTITION BY upper(trim(vin)) ORDER BY created_at DESC, position.latitude DESC,
                            position.longitude DESC, position.heading DESC, position.position_at DESC) AS rn
  FROM vehicle_status
  WHERE vin IS NOT NULL AND trim(vin) <> '' AND position IS NOT NULL AND position.latitude IS NOT NULL
    AND position.longitude IS NOT NULL AND position.position_at IS NOT NULL) WHERE rn = 1
