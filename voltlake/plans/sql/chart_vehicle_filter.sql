SELECT minute_ts, min(min_battery_percent) AS min_battery_percent,
       sum(event_count)::BIGINT AS total_events
FROM ${gold_vehicle_minute}
WHERE vehicle_id IN ('veh-5bd1e995', 'veh-fa096346', 'veh-9840dcf7', 'veh-retired')
GROUP BY ALL
