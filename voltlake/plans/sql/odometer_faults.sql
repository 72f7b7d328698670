SELECT *,
       CASE WHEN odometer_miles < previous_miles THEN 'backwards'
            WHEN odometer_miles - previous_miles
                 > 0.25 + 200 * ((epoch_us(event_ts) - epoch_us(previous_ts)) / 3600e6)
            THEN 'jump' END AS fault
FROM (
    SELECT vehicle_id, event_ts, odometer_miles, lag(event_ts) OVER in_order AS previous_ts,
           lag(odometer_miles) OVER in_order AS previous_miles
    FROM ${readings}
    WHERE odometer_miles IS NOT NULL
    WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY event_ts)
)
WHERE fault IS NOT NULL
