SELECT (SELECT count(*) FROM ${gold_vehicle_minute}) AS vehicle_rows,
       (SELECT count(*) FROM ${gold_fleet_minute}) AS fleet_rows,
       count(*) AS total_events, count(*) > 0 AS has_data
FROM telemetry_silver
