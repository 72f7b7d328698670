SELECT vehicle_id AS vin, date_trunc('minute', event_ts) AS window_start,
       date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
       avg(battery_percent) AS avg_battery_level, avg(speed_mph) AS avg_speed,
       count(*) AS total_events
FROM telemetry_silver
WHERE event_ts IS NOT NULL AND (ingest_ts IS NULL OR ingest_ts <= window_end + INTERVAL 10 MINUTE)
GROUP BY ALL
