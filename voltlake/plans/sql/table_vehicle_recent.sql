SELECT minute_ts, min_battery_percent, event_count
FROM ${gold_vehicle_minute}
ORDER BY minute_ts DESC NULLS LAST, vehicle_id NULLS LAST
LIMIT 100
