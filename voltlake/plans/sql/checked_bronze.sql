WITH flat_events AS (SELECT *, payload.* FROM telemetry_bronze)
SELECT * FROM ${checked_events}
