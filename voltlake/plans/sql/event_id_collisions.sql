SELECT event_id, count(*) AS row_count, count(DISTINCT (vehicle_id, event_ts)) AS events,
       count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT event_ts) AS instants,
       events - instants AS lost_by_dedup
FROM ${attributable_rows}
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING events > 1
