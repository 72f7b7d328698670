SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS messages,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes,
       count(*) FILTER (passed) AS accepted, avg(passed::INTEGER) AS accepted_share
FROM (
    SELECT msg_value, passed, date_trunc('minute', msg_ts) - to_minutes(unnest(range(10)))
           AS window_start
    FROM ${checked_messages}
)
GROUP BY window_start
