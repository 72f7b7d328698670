SELECT date_trunc('minute', event_ts) AS minute_ts, avg(speed_mph) AS avg_speed_mph_fleet,
       min(battery_percent) AS min_battery_percent_fleet, count(*) AS total_events
FROM telemetry_silver
GROUP BY ALL
