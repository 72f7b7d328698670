SELECT * FROM (
    SELECT minute_ts, sum(event_count)::BIGINT AS total_events
    FROM ${gold_vehicle_minute}
    GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10000
)
ORDER BY minute_ts
