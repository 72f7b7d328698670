WITH heard AS (
    SELECT source, floor(epoch(ingest_ts) / 600)::BIGINT AS slot, count(*) AS seen
    FROM telemetry_silver
    WHERE source IS NOT NULL AND ingest_ts IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT source, unnest(generate_series(first_slot, last_slot)) AS slot
    FROM (SELECT DISTINCT source, min(slot) OVER () AS first_slot, max(slot) OVER () AS last_slot
          FROM heard)
), judged AS (
    SELECT *, avg(seen) OVER same_time AS usual,
           10 * seen * count(*) OVER same_time <= sum(seen) OVER same_time AS is_down
    FROM (SELECT source, slot, coalesce(seen, 0) AS seen
          FROM grid LEFT JOIN heard USING (source, slot))
    WINDOW same_time AS (PARTITION BY source, (slot % 144 + 144) % 144)
)
SELECT source, to_timestamp(min(slot) * 600) AS outage_start,
       to_timestamp((max(slot) + 1) * 600) AS outage_end,
       sum(seen)::BIGINT AS seen_events, sum(usual) AS usual_events
FROM (
    SELECT *, slot - row_number() OVER (PARTITION BY source ORDER BY slot) AS run
    FROM judged
    WHERE is_down
)
GROUP BY source, run
HAVING count(*) >= 2 AND usual_events > 0
