SELECT vehicle_id, count(*) AS rests, sum(seconds_apart) / 3600 AS rest_hours,
       sum(battery_drop)::BIGINT AS percent_lost, 24 * percent_lost / rest_hours AS percent_per_day
FROM ${reading_pairs}
WHERE seconds_apart >= 3600 AND odometer_miles = odometer_before AND battery_drop >= 0
GROUP BY vehicle_id
