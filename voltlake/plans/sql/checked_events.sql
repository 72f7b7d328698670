-- The rows of flat_events with their times read, and whether they pass the range checks.
SELECT *,
       CASE WHEN regexp_full_match(trim(event_time), ${iso_time_pattern})
            THEN try_cast(trim(event_time) AS TIMESTAMPTZ) END AS event_ts,
       CASE WHEN regexp_full_match(trim(ingest_time), ${iso_time_pattern})
            THEN try_cast(trim(ingest_time) AS TIMESTAMPTZ) END AS ingest_ts,
       coalesce(battery_percent BETWEEN 0 AND 100 AND speed_mph >= 0, false) AS passed
FROM flat_events
