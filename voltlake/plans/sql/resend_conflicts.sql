SELECT event_ts::DATE AS day, count(*) AS events,
       count(*) FILTER (deliveries > 1) AS repeated_events,
       sum(deliveries - 1)::BIGINT AS surplus_rows,
       count(*) FILTER (arrivals > 1) AS resent_events,
       count(*) FILTER (batteries > 1) AS battery_conflicts,
       count(*) FILTER (speeds > 1) AS speed_conflicts,
       count(*) FILTER (odometers > 1) AS odometer_conflicts,
       coalesce(max(resend_micros), 0) / 1e6 AS longest_resend_seconds
FROM (
    SELECT event_ts, count(*) AS deliveries, count(DISTINCT ingest_ts) AS arrivals,
           count(DISTINCT battery_percent) AS batteries, count(DISTINCT speed_mph) AS speeds,
           count(DISTINCT odometer_miles) AS odometers,
           epoch_us(max(ingest_ts)) - epoch_us(min(ingest_ts)) AS resend_micros
    FROM ${attributable_rows}
    WHERE event_id IS NOT NULL
    GROUP BY event_id, vehicle_id, event_ts
)
GROUP BY day
