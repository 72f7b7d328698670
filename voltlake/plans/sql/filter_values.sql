WITH gold AS (SELECT * FROM ${gold_vehicle_minute})
SELECT 'vehicle_id' AS column_name, vehicle_id AS filter_value,
       dense_rank() OVER (ORDER BY vehicle_id) AS value_rank
FROM gold WHERE vehicle_id IS NOT NULL
UNION
SELECT 'min_battery_percent', min_battery_percent::VARCHAR,
       dense_rank() OVER (ORDER BY min_battery_percent)
FROM gold
UNION
SELECT 'event_count', event_count::VARCHAR, dense_rank() OVER (ORDER BY event_count) FROM gold
