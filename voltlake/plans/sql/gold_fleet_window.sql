SELECT date_trunc('minute', event_ts) AS window_start,
       date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
       count(DISTINCT vehicle_id) AS total_vehicles,
       avg(battery_percent) AS avg_battery_level, avg(speed_mph) AS avg_speed,
       count(*) AS total_events
FROM telemetry_silver
WHERE event_ts IS NOT NULL
GROUP BY ALL
