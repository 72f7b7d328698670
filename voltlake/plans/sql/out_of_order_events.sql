SELECT vehicle_id, count(*) AS row_count, count(*) FILTER (behind > 0) AS behind_rows,
       count(*) FILTER (behind > 600) AS far_behind_rows,
       coalesce(max(behind) FILTER (behind > 0), 0) AS max_behind_seconds
FROM (
    SELECT vehicle_id, (epoch_us(max(event_ts) OVER earlier) - epoch_us(event_ts)) / 1e6 AS behind
    FROM ${attributable_rows}
    WHERE ingest_ts IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY vehicle_id ORDER BY epoch_us(ingest_ts)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
GROUP BY vehicle_id
