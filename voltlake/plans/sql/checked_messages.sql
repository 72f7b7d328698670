WITH flat_events AS (SELECT * FROM ${parsed_messages})
SELECT * FROM ${checked_events}
