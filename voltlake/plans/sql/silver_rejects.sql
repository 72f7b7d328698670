SELECT event_id, vehicle_id, event_time, ingest_time, source,
       battery_percent, speed_mph, odometer_miles,
       CASE WHEN payload IS NULL THEN 'no_payload'
            WHEN battery_percent IS NULL THEN 'battery_null'
            WHEN battery_percent NOT BETWEEN 0 AND 100 THEN 'battery_range'
            WHEN speed_mph IS NULL THEN 'speed_null'
            ELSE 'speed_negative' END AS reason
FROM ${checked_bronze}
WHERE NOT passed
