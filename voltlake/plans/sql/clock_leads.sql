-- Each Silver row with the whole seconds by which it, and its clock on that day, are ahead.
WITH own AS (
    SELECT *, ingest_ts::DATE AS day,
           floor((epoch_us(event_ts) - epoch_us(ingest_ts)) / 1e6)::BIGINT AS own_lead
    FROM telemetry_silver
), clocks AS (
    SELECT vehicle_id, day,
           greatest(leads[greatest(3, len(leads) // 2 + 1)], 0) AS of_majority,
           [lead FOR lead IN leads IF lead <= of_majority + 3600] AS sound,
           sound[greatest(3, len(sound) // 20 + 1)] AS of_quickest
    FROM (
        SELECT vehicle_id, day, list(own_lead ORDER BY own_lead DESC) AS leads
        FROM own
        WHERE vehicle_id <> '' AND own_lead >= -365 * 86400
        GROUP BY ALL
    )
)
SELECT own.*, greatest(of_quickest, 0) AS clock_lead,
       coalesce(own_lead NOT BETWEEN -365 * 86400 AND clock_lead + 3600, false) AS is_glitch
FROM own LEFT JOIN clocks USING (vehicle_id, day)
