SELECT minute_ts, total_events,
       (sum(total_events) OVER past_hour)::BIGINT AS hour_events,
       sum(avg_speed_mph_fleet * total_events) OVER past_hour / sum(total_events) OVER past_hour
           AS hour_avg_speed_mph,
       min(min_battery_percent_fleet) OVER past_hour AS hour_min_battery,
       (sum(total_events) OVER (ORDER BY minute_ts))::BIGINT AS running_events,
       coalesce(sum(total_events) OVER week_ago, 0)::BIGINT AS week_ago_events
FROM ${gold_fleet_minute}
WHERE minute_ts IS NOT NULL
WINDOW past_hour AS (ORDER BY minute_ts RANGE INTERVAL 59 MINUTE PRECEDING),
       week_ago AS (
           ORDER BY minute_ts RANGE BETWEEN INTERVAL 168 HOUR PRECEDING
               AND INTERVAL 168 HOUR PRECEDING
       )
