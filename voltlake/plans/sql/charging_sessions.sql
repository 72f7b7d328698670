SELECT vehicle_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       min(battery_percent) AS start_percent, max(battery_percent) AS end_percent,
       count(*) AS readings,
       (end_percent - start_percent) / ((epoch_us(session_end) - epoch_us(session_start)) / 3600e6)
           AS percent_per_hour
FROM (
    SELECT *, sum(if(speed_before = 0 AND seconds_apart <= 300 AND battery_drop <= 0, 0, 1))
              OVER (PARTITION BY vehicle_id ORDER BY event_ts) AS stand
    FROM ${reading_pairs}
    WHERE speed_mph = 0
)
GROUP BY vehicle_id, stand
HAVING end_percent - start_percent >= 5
