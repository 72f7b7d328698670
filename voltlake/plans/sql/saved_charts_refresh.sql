WITH selected AS (
    SELECT chart_id, metric_aggregate, order_desc, row_limit,
           CASE time_grain WHEN 'PT1M' THEN minute_ts
                           WHEN 'PT1H' THEN date_trunc('hour', minute_ts)
                           WHEN 'P1D' THEN date_trunc('day', minute_ts) END AS bucket_ts,
           CASE WHEN by_vehicle THEN gold.vehicle_id END AS vehicle_id,
           CASE metric_column WHEN 'avg_speed_mph' THEN avg_speed_mph
                              WHEN 'max_speed_mph' THEN max_speed_mph
                              WHEN 'min_battery_percent' THEN min_battery_percent
                              WHEN 'event_count' THEN event_count END AS measure
    FROM saved_charts JOIN ${gold_vehicle_minute} AS gold
      ON (time_from IS NULL OR minute_ts >= time_from) AND (time_to IS NULL OR minute_ts < time_to)
     AND (coalesce(len(vehicle_ids), 0) = 0 OR list_contains(vehicle_ids, gold.vehicle_id))
    WHERE coalesce(time_grain, 'PT1M') IN ('PT1M', 'PT1H', 'P1D')
      AND metric_aggregate IN ('SUM', 'MIN', 'MAX', 'AVG', 'COUNT')
      AND (metric_column IN ('avg_speed_mph', 'max_speed_mph', 'min_battery_percent', 'event_count')
           OR metric_column IS NULL AND metric_aggregate = 'COUNT')
), points AS (
    SELECT chart_id, bucket_ts, vehicle_id, order_desc, row_limit,
           CASE metric_aggregate WHEN 'SUM' THEN sum(measure) WHEN 'MIN' THEN min(measure)
                                 WHEN 'MAX' THEN max(measure) WHEN 'AVG' THEN avg(measure)
                                 ELSE count(*) END AS metric_value
    FROM selected
    GROUP BY chart_id, bucket_ts, vehicle_id, order_desc, row_limit, metric_aggregate
)
SELECT chart_id, bucket_ts, vehicle_id, metric_value
FROM points
QUALIFY coalesce(row_limit, 0) <= 0 OR row_limit >= row_number() OVER (
    PARTITION BY chart_id
    ORDER BY if(order_desc IS FALSE, 0, metric_value) DESC, metric_value, bucket_ts, vehicle_id
)
