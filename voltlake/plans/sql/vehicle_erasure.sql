WITH events AS (
    SELECT *, date_trunc('minute', event_ts) AS minute_ts, event_ts::DATE AS event_date,
           coalesce(
               translate(trim(vehicle_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz')
                   NOT IN ('veh-5bd1e995', 'veh-9840dcf7', 'veh-retired'),
               true
           ) AS stays
    FROM (
        SELECT 'bronze' AS layer, vehicle_id, event_ts, battery_percent FROM ${checked_bronze}
        UNION ALL
        SELECT unnest(['silver', 'gold_vehicle', 'gold_fleet']), vehicle_id, event_ts,
               battery_percent
        FROM telemetry_silver
    )
)
SELECT layer, event_date,
       CASE layer WHEN 'gold_vehicle' THEN count(DISTINCT row(vehicle_id, minute_ts))
                  WHEN 'gold_fleet' THEN count(DISTINCT row(minute_ts))
                  ELSE count(*) END AS rows_before,
       CASE layer WHEN 'gold_vehicle' THEN count(DISTINCT row(vehicle_id, minute_ts)) FILTER (stays)
                  WHEN 'gold_fleet' THEN count(DISTINCT row(minute_ts)) FILTER (stays)
                  ELSE count(*) FILTER (stays) END AS rows_after,
       count(*) FILTER (stays) AS events_after,
       min(battery_percent) FILTER (stays) AS min_battery_after
FROM events
GROUP BY layer, event_date
