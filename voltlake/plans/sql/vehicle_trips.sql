WITH moving_rows AS (SELECT * FROM ${readings} WHERE speed_mph > 0)
SELECT vehicle_id, min(event_ts) AS trip_start, max(event_ts) AS trip_end, count(*) AS readings,
       avg(speed_mph) AS avg_speed_mph, max(speed_mph) AS max_speed_mph,
       arg_min(battery_percent, event_ts) - arg_max(battery_percent, event_ts) AS battery_used,
       arg_max(odometer_miles, event_ts) FILTER (odometer_miles > 0)
           - arg_min(odometer_miles, event_ts) FILTER (odometer_miles > 0) AS distance_miles
FROM ${numbered_trips}
GROUP BY vehicle_id, trip
