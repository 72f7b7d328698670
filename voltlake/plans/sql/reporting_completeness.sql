SELECT vehicle_id, minute_ts::DATE AS day, count(*) AS active_minutes,
       count(*) FILTER (heard = 6) AS full_minutes, sum(heard)::BIGINT AS heard_slots,
       avg(heard) / 6 AS completeness, sum(row_count - heard)::BIGINT AS surplus_rows
FROM (
    SELECT vehicle_id, date_trunc('minute', event_ts) AS minute_ts,
           count(DISTINCT second(event_ts) // 10) AS heard, count(*) AS row_count
    FROM ${attributable_rows}
    GROUP BY ALL
)
GROUP BY ALL
