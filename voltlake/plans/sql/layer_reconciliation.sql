SELECT msg_partition, date_trunc('hour', msg_ts) AS hour_ts, count(*) AS messages,
       count(*) FILTER (is_blank) AS blank_rows,
       count(*) FILTER (NOT is_blank AND NOT passed) AS rejected_rows,
       count(*) FILTER (passed) AS silver_rows,
       count(*) FILTER (passed AND event_ts IS NULL) AS untimed_rows,
       count(*) FILTER (passed AND vehicle_id IS NULL) AS unowned_rows
FROM (
    SELECT *, coalesce(event_id, vehicle_id, event_time, ingest_time, source) IS NULL
              AND coalesce(battery_percent, speed_mph, odometer_miles) IS NULL AS is_blank
    FROM ${checked_messages}
)
GROUP BY ALL
