-- Per-vehicle Gold over the rows of clean_events.
SELECT vehicle_id, date_trunc('minute', event_ts) AS minute_ts, avg(speed_mph) AS avg_speed_mph,
       max(speed_mph) AS max_speed_mph, min(battery_percent) AS min_battery_percent,
       count(*) AS event_count
FROM clean_events
GROUP BY ALL
