SELECT * FROM telemetry_silver
QUALIFY event_id IS NULL OR event_ts IS NULL OR row_number() OVER (
    PARTITION BY event_id, event_ts
    ORDER BY ingest_ts, vehicle_id, source, battery_percent, speed_mph, odometer_miles
) = 1
