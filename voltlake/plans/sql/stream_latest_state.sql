SELECT vehicle_id, event_ts, battery_percent, speed_mph, odometer_miles,
       count(*) OVER (PARTITION BY vehicle_id) AS events_seen
FROM ${attributable_rows}
WHERE ingest_ts IS NULL OR event_ts <= ingest_ts + INTERVAL 300 SECOND
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id
    ORDER BY event_ts DESC, battery_percent, speed_mph DESC, odometer_miles DESC NULLS LAST
) = 1
