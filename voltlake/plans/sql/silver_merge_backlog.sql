SELECT * EXCLUDE (from_backlog),
       CASE WHEN NOT from_backlog THEN 'kept'
            WHEN bool_and(from_backlog) OVER (PARTITION BY event_id, event_ts) THEN 'inserted'
            ELSE 'updated' END AS action
FROM (
    SELECT *, false AS from_backlog FROM telemetry_silver
    UNION ALL
    SELECT *, true FROM ${bronze_to_silver}
)
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id, event_ts
    ORDER BY from_backlog DESC, ingest_ts DESC NULLS LAST,
             vehicle_id, source, battery_percent, speed_mph, odometer_miles
) = 1
