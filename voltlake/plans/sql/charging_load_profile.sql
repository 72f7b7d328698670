SELECT period_start, count(DISTINCT vehicle_id) AS vehicles, count(*) AS sessions,
       sum(hours) * 4 AS mean_charging, sum(hours * percent_per_hour) AS percent_gained
FROM (
    SELECT *, (epoch_us(least(session_end, period_start + INTERVAL 15 MINUTE))
               - epoch_us(greatest(session_start, period_start))) / 3600e6 AS hours
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, session_start), session_end,
                               INTERVAL 15 MINUTE)) AS period_start
        FROM ${charging_sessions}
    )
)
GROUP BY period_start
