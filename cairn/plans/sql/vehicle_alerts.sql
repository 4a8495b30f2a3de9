-- Position, status, trigger, door and alert events from readings of registered vehicles.
WITH r AS (
  SELECT DISTINCT ON (upper(trim(vin)), created_at) * REPLACE (upper(trim(vin)) AS vin) FROM vehicle_status
  WHERE upper(trim(vin)) IN (SELECT upper(trim(vin)) FROM vehicles WHERE vin IS NOT NULL)
), e AS (
  SELECT *, position IS NOT NULL AND position.latitude IS NOT NULL AND position.longitude IS NOT NULL AS hp,
         vin || '_' || strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') AS event_id FROM r
)
SELECT event_id, vin, feed, 'POSITION' AS event_category, trigger_type AS event_type, created_at,
       position.latitude AS latitude, position.longitude AS longitude, position.position_at AS position_at
FROM e WHERE feed = 'beta' AND hp AND trigger_type IS NOT NULL
UNION ALL
SELECT event_id, vin, feed, 'STATUS', trigger_type, created_at, position.latitude, position.longitude, created_at
FROM e WHERE feed = 'beta' AND trigger_type IS NOT NULL
UNION ALL
SELECT event_id, vin, feed, 'TRIGGER', trigger_type, created_at, position.latitude, position.longitude, position.position_at
FROM e WHERE feed = 'alpha' AND position IS NOT NULL AND trigger_type IS NOT NULL
UNION ALL
SELECT event_id, vin, feed, 'DOOR', door_status, created_at, position.latitude, position.longitude, position.position_at
FROM e WHERE feed = 'alpha' AND position IS NOT NULL AND door_status IS NOT NULL
UNION ALL
SELECT event_id, vin, feed, 'ALERT', 'TELL_TALE', created_at, position.latitude, position.longitude, position.position_at
FROM e WHERE feed = 'alpha' AND position IS NOT NULL AND tell_tales IS NOT NULL AND tell_tales <> ''
