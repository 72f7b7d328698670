SELECT hour_ts, sum(sent)::BIGINT AS messages, sum(bytes)::BIGINT AS value_bytes,
       count(*) AS active_partitions,
       first(msg_partition ORDER BY sent DESC, msg_partition) AS busiest_partition,
       max(sent) / sum(sent) AS busiest_share,
       busiest_share * (SELECT count(DISTINCT msg_partition) FROM telemetry_topic) AS imbalance
FROM (
    SELECT date_trunc('hour', msg_ts) AS hour_ts, msg_partition, count(*) AS sent,
           coalesce(sum(octet_length(msg_value)), 0) AS bytes
    FROM telemetry_topic
    GROUP BY ALL
)
GROUP BY hour_ts
