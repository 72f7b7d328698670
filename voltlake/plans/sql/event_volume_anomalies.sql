WITH heard AS (
    SELECT date_trunc('minute', ingest_ts) AS minute_ts, count(*) AS seen
    FROM telemetry_silver
    GROUP BY ALL
), series AS (
    SELECT minute_ts, coalesce(seen, 0) AS event_count
    FROM (
        SELECT unnest(generate_series(min(minute_ts), max(minute_ts), INTERVAL 1 MINUTE))
               AS minute_ts
        FROM heard
    ) LEFT JOIN heard USING (minute_ts)
), compared AS (
    SELECT *, count(*) OVER baseline AS known, sum(event_count) OVER baseline AS total,
           sum(event_count * event_count) OVER baseline AS squares
    FROM series
    WINDOW baseline AS (ORDER BY minute_ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT minute_ts, event_count, total / 60 AS baseline_mean,
       sqrt(60 * squares - total * total) / 60 AS baseline_stddev,
       if(60 * event_count > total, 'spike', 'drop') AS direction
FROM compared
WHERE known = 60
  AND (60 * event_count - total) * (60 * event_count - total) > 9 * (60 * squares - total * total)
