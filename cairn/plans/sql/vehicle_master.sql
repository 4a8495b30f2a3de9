-- Vehicle dimension: registry rows and telematics VINs matched on the normalised VIN.
WITH reg AS (
  SELECT * FROM (
    SELECT upper(trim(vin)) AS nvin, *, row_number() OVER (PARTITION BY upper(trim(vin))
           ORDER BY modified_at DESC, vehicle_id DESC) AS rn
    FROM vehicles WHERE vin IS NOT NULL AND trim(vin) <> '') WHERE rn = 1
), fd AS (
  SELECT nvin, feed FROM (
    SELECT upper(trim(vin)) AS nvin, feed, row_number() OVER (PARTITION BY upper(trim(vin))
           ORDER BY created_at DESC, feed ASC) AS rn
    FROM vehicle_status WHERE vin IS NOT NULL AND trim(vin) <> '') WHERE rn = 1
)
SELECT coalesce(r.nvin, f.nvin) AS vin, r.vehicle_id, r.plate, r.make, r.model, lower(trim(r.fuel_type)) AS fuel_type,
       r.status, f.feed, r.nvin IS NOT NULL AS in_registry, f.nvin IS NOT NULL AS in_feed
FROM reg r FULL OUTER JOIN fd f ON r.nvin = f.nvin
