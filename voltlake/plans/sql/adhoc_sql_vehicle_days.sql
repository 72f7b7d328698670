WITH fleet AS (
    SELECT *, sum(total_events) OVER (PARTITION BY minute_ts::DATE) AS day_events
    FROM ${gold_fleet_minute}
), days AS (
    SELECT vehicle_id, minute_ts::DATE AS day, count(*) AS active_minutes,
           sum(event_count)::BIGINT AS events, sum(event_count) / max(day_events) AS fleet_share,
           count(*) FILTER (event_count = total_events) AS solo_minutes
    FROM ${gold_vehicle_minute} JOIN fleet USING (minute_ts)
    WHERE vehicle_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY day ORDER BY events DESC))::INTEGER AS day_rank FROM days
