WITH clean_events AS (
    SELECT DISTINCT * FROM telemetry_silver
    WHERE event_ts::DATE BETWEEN '2026-03-09' AND '2026-03-11'
    UNION ALL
    SELECT * FROM telemetry_silver
    WHERE event_ts IS NULL OR event_ts::DATE NOT BETWEEN '2026-03-09' AND '2026-03-11'
)
SELECT minute_ts::DATE AS event_date, * FROM ${vehicle_minutes}
