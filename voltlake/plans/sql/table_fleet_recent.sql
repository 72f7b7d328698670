SELECT minute_ts, total_events, min_battery_percent_fleet
FROM ${gold_fleet_minute}
ORDER BY minute_ts DESC NULLS LAST
LIMIT 100
