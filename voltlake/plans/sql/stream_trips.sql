WITH moving_rows AS (SELECT * FROM ${attributable_rows} WHERE speed_mph > 0)
SELECT vehicle_id, min(event_ts) AS trip_start, max(event_ts) AS trip_end, count(*) AS event_count,
       max(speed_mph) AS max_speed_mph, min(battery_percent) AS min_battery_percent
FROM ${numbered_trips}
GROUP BY vehicle_id, trip
