SELECT msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER in_order - 1
           AS missing_count,
       lag(msg_ts) OVER in_order AS ts_before, msg_ts AS ts_after
FROM telemetry_topic
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
