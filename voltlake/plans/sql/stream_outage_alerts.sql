SELECT vehicle_id, last_heard, last_heard + INTERVAL 600 SECOND AS alert_ts,
       lead(last_heard) OVER (PARTITION BY vehicle_id ORDER BY last_heard) AS recovered_ts
FROM (
    SELECT DISTINCT vehicle_id, ingest_ts AS last_heard
    FROM telemetry_silver
    WHERE vehicle_id IS NOT NULL AND ingest_ts IS NOT NULL
)
QUALIFY coalesce(recovered_ts, max(last_heard) OVER ()) > alert_ts
