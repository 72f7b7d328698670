-- Each reading beside the vehicle's one before.
SELECT *, (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER in_order)) / 1e6 AS seconds_apart,
       lag(speed_mph) OVER in_order AS speed_before,
       lag(odometer_miles) OVER in_order AS odometer_before,
       lag(battery_percent) OVER in_order - battery_percent AS battery_drop
FROM ${readings}
WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY event_ts)
