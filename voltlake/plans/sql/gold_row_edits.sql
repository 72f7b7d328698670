SELECT * REPLACE (
    if(max_speed_mph > 200, NULL, avg_speed_mph) AS avg_speed_mph,
    if(max_speed_mph > 200, NULL, max_speed_mph) AS max_speed_mph
)
FROM ${gold_vehicle_minute}
WHERE minute_ts IS NOT NULL AND vehicle_id IS DISTINCT FROM ''
