SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       ceil(gap_seconds / 10)::BIGINT - 1 AS missed_polls
FROM (
    SELECT vehicle_id, lag(event_ts) OVER (PARTITION BY vehicle_id ORDER BY event_ts) AS gap_start,
           event_ts AS gap_end
    FROM ${readings}
)
WHERE gap_seconds > 300
