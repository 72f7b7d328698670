SELECT (cell // 24 + 1)::INTEGER AS weekday, (cell % 24)::INTEGER AS hour_of_day,
       count(event_ts) AS event_count, count(DISTINCT vehicle_id) AS vehicles,
       avg(speed_mph) AS avg_speed_mph, avg((speed_mph > 0)::INTEGER) AS moving_share
FROM range(168) AS cells (cell)
LEFT JOIN telemetry_silver ON cell = (isodow(event_ts) - 1) * 24 + hour(event_ts)
GROUP BY cell
