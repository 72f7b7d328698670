WITH clean_events AS (SELECT * FROM telemetry_silver)
SELECT * FROM ${vehicle_minutes}
