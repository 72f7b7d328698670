SELECT source, count(*) AS row_count,
       count(*) - count(event_id) AS null_event_id,
       count(*) - count(vehicle_id) AS null_vehicle_id,
       count(*) - count(event_ts) AS bad_event_time,
       count(*) - count(ingest_ts) AS bad_ingest_time,
       count(*) - count(battery_percent) AS null_battery,
       count(*) - count(speed_mph) AS null_speed,
       count(*) - count(odometer_miles) AS null_odometer,
       count(*) FILTER (battery_percent NOT BETWEEN 0 AND 100) AS battery_out_of_range,
       count(*) FILTER (speed_mph < 0) AS negative_speed,
       avg(passed::INTEGER) AS pass_share
FROM ${checked_bronze}
GROUP BY source
