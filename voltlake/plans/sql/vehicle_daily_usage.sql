SELECT *, closing_odometer - lag(closing_odometer IGNORE NULLS)
       OVER (PARTITION BY vehicle_id ORDER BY day)
          AS miles
FROM (
    SELECT vehicle_id, event_ts::DATE AS day,
           count(DISTINCT date_trunc('minute', event_ts)) AS active_minutes,
           count(DISTINCT date_trunc('minute', event_ts)) FILTER (speed_mph > 0) AS moving_minutes,
           min(battery_percent) AS min_battery_percent,
           arg_max(odometer_miles, event_ts) FILTER (odometer_miles > 0) AS closing_odometer
    FROM ${readings}
    GROUP BY ALL
)
