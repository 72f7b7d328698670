SELECT * FROM (
    SELECT minute_ts, min(min_battery_percent) AS min_battery_percent
    FROM ${gold_vehicle_minute}
    GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10000
)
ORDER BY minute_ts
