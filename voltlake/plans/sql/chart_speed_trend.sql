SELECT minute_ts, avg(avg_speed_mph) AS avg_vehicle_speed_mph, avg_speed_mph_fleet,
       max(max_speed_mph) AS max_speed_mph, min(min_battery_percent) AS min_battery_percent
FROM ${gold_vehicle_minute} JOIN ${gold_fleet_minute} USING (minute_ts)
GROUP BY ALL
