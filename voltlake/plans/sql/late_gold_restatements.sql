SELECT run_ts, count(*) AS arrived_rows,
       count(DISTINCT (vehicle_id, minute_ts)) FILTER (NOT restates) AS new_groups,
       count(DISTINCT (vehicle_id, minute_ts)) FILTER (restates) AS restated_groups,
       count(*) FILTER (restates) AS restating_rows,
       min(minute_ts) FILTER (restates) AS oldest_restated_minute
FROM (
    SELECT *, run_ts > min(run_ts) OVER (PARTITION BY vehicle_id, minute_ts) AS restates
    FROM (
        SELECT vehicle_id, date_trunc('minute', event_ts) AS minute_ts,
               time_bucket(INTERVAL 10 MINUTE, ingest_ts) + INTERVAL 10 MINUTE AS run_ts
        FROM telemetry_silver
        WHERE event_ts IS NOT NULL AND ingest_ts IS NOT NULL
    )
)
GROUP BY run_ts
