-- One row per vehicle and instant.
SELECT vehicle_id, event_ts, max(speed_mph) AS speed_mph, min(battery_percent) AS battery_percent,
       max(odometer_miles) AS odometer_miles
FROM ${attributable_rows}
GROUP BY ALL
