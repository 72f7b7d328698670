SELECT * FROM ${bronze_to_silver}
WHERE event_id IS NOT NULL AND vehicle_id IS NOT NULL AND event_ts IS NOT NULL
