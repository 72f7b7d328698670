SELECT * FROM telemetry_silver WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL
