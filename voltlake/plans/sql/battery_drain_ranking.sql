SELECT *, (rank() OVER (ORDER BY percent_per_100_miles DESC))::INTEGER AS drain_rank
FROM (
    SELECT vehicle_id, sum((speed_mph + speed_before) / 2 * seconds_apart / 3600) AS miles,
           sum(battery_drop)::BIGINT AS percent_used,
           100 * percent_used / miles AS percent_per_100_miles
    FROM ${reading_pairs}
    WHERE seconds_apart <= 300 AND (speed_mph > 0 OR speed_before > 0)
    GROUP BY vehicle_id
    HAVING miles >= 10
)
