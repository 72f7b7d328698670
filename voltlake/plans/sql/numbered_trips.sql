-- The rows of moving_rows, each with the number of its vehicle's trip.
SELECT *, sum(opens::INTEGER) OVER (PARTITION BY vehicle_id ORDER BY event_ts) AS trip
FROM (
    SELECT *, coalesce(epoch_us(event_ts) - epoch_us(lag(event_ts) OVER in_order) > 300e6, true)
           AS opens
    FROM moving_rows
    WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY event_ts)
)
