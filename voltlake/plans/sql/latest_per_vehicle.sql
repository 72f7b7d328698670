SELECT * FROM ${gold_vehicle_minute}
WHERE vehicle_id IS NOT NULL AND minute_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY minute_ts DESC) = 1
