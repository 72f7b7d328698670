SELECT minute_ts, min(min_battery_percent) AS min_battery_percent,
       sum(event_count)::BIGINT AS total_events
FROM ${gold_vehicle_minute}
WHERE minute_ts >= '2026-03-05 06:00:30+00' AND minute_ts < '2026-03-09 20:00:00+00'
GROUP BY ALL
