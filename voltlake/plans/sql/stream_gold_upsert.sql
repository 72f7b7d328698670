WITH clean_events AS (SELECT * FROM ${bronze_to_silver})
SELECT * FROM ${vehicle_minutes}
