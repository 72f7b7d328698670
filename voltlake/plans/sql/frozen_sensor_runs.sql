WITH merged AS (
    SELECT vehicle_id, event_ts, max(speed_mph) AS speed_mph, max(odometer_miles) AS odometer_miles
    FROM ${attributable_rows}
    WHERE odometer_miles IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_ts)
              - row_number() OVER (PARTITION BY vehicle_id, speed_mph,
                  odometer_miles ORDER BY event_ts)
              AS run
    FROM merged
)
SELECT vehicle_id, min(event_ts) AS run_start, max(event_ts) AS run_end, count(*) AS readings,
       speed_mph, odometer_miles
FROM numbered
WHERE speed_mph > 0
GROUP BY vehicle_id, speed_mph, odometer_miles, run
HAVING count(*) >= 5
