SELECT date_trunc('minute', event_ts) AS minute_ts,
       min(battery_percent::DOUBLE) FILTER (vehicle_id = 'veh-5bd1e995') AS veh_5bd1e995,
       min(battery_percent::DOUBLE) FILTER (vehicle_id = 'veh-fa096346') AS veh_fa096346,
       min(battery_percent::DOUBLE) FILTER (vehicle_id = 'veh-9840dcf7') AS veh_9840dcf7,
       min(battery_percent::DOUBLE) FILTER (vehicle_id = 'veh-retired') AS veh_retired
FROM telemetry_silver
WHERE vehicle_id IN ('veh-5bd1e995', 'veh-fa096346', 'veh-9840dcf7', 'veh-retired')
  AND event_ts IS NOT NULL
GROUP BY ALL
