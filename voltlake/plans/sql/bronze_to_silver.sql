SELECT event_id, vehicle_id, source, event_ts, ingest_ts, battery_percent, speed_mph, odometer_miles
FROM ${checked_bronze}
WHERE passed
