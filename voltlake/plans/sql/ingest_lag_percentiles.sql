SELECT source, day, len(lags) AS row_count, negative_rows,
       lags[(50 * len(lags) + 99) // 100] AS p50_seconds,
       lags[(95 * len(lags) + 99) // 100] AS p95_seconds,
       lags[(99 * len(lags) + 99) // 100] AS p99_seconds,
       lags[-1] AS max_seconds
FROM (
    SELECT source, ingest_ts::DATE AS day, count(*) FILTER (ingest_ts < event_ts) AS negative_rows,
           list_sort(list((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6)) AS lags
    FROM telemetry_silver
    WHERE event_ts IS NOT NULL AND ingest_ts IS NOT NULL
    GROUP BY 1, 2
)
