SELECT grain, level, if(level = 'vehicle', vehicle_id, NULL) AS vehicle_id,
       date_trunc(unit, event_ts) AS bucket_ts, avg(speed_mph) AS avg_speed_mph,
       max(speed_mph) AS max_speed_mph, min(battery_percent) AS min_battery_percent,
       count(*) AS event_count, count(DISTINCT date_trunc('minute', event_ts)) AS active_minutes
FROM (
    SELECT *, unnest(['PT1H', 'P1D']) AS grain, unnest(['hour', 'day']) AS unit
    FROM (SELECT *, unnest(['vehicle', 'fleet']) AS level FROM telemetry_silver)
)
WHERE event_ts IS NOT NULL
GROUP BY 1, 2, 3, 4
