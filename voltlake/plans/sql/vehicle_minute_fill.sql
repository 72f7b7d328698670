WITH known AS (
    SELECT vehicle_id, minute_ts, min_battery_percent AS level,
           lead(min_battery_percent) OVER in_order AS next_level,
           date_diff('minute', minute_ts, lead(minute_ts) OVER in_order) AS apart
    FROM ${gold_vehicle_minute}
    WHERE vehicle_id IS NOT NULL AND minute_ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY minute_ts)
)
SELECT vehicle_id, minute_ts, level::DOUBLE AS battery_level, false AS filled FROM known
UNION ALL
SELECT vehicle_id, minute_ts + to_minutes(step), level + (next_level - level) * step / apart, true
FROM (SELECT *, unnest(range(1, apart)) AS step FROM known WHERE apart <= 15)
