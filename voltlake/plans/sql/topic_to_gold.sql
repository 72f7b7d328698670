WITH clean_events AS (SELECT * FROM ${topic_as_silver})
SELECT * FROM ${vehicle_minutes}
