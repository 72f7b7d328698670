SELECT event_id, vehicle_id, source,
       if(repair = 'from_arrival', ingest_ts, event_ts - to_seconds(correction)) AS event_ts,
       ingest_ts, battery_percent, speed_mph, odometer_miles, event_ts AS reported_ts, repair
FROM (
    SELECT *, if(clock_lead > 3600 AND own_lead < 1800, 0, clock_lead) AS correction,
           CASE WHEN is_glitch OR event_ts IS NULL AND ingest_ts IS NOT NULL THEN 'from_arrival'
                WHEN correction > 0 AND event_ts IS NOT NULL THEN 'shifted' END AS repair
    FROM ${clock_leads}
)
