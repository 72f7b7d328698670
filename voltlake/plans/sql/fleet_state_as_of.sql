SELECT hours.vehicle_id, snapshot_ts, event_ts AS reading_ts, battery_percent, speed_mph,
       odometer_miles
FROM (
    SELECT DISTINCT vehicle_id, hour_ts + to_hours(unnest(range(25))) AS snapshot_ts
    FROM (SELECT DISTINCT vehicle_id, date_trunc('hour', event_ts) AS hour_ts
          FROM ${attributable_rows})
) AS hours
ASOF JOIN ${readings} AS latest ON hours.vehicle_id = latest.vehicle_id AND snapshot_ts >= event_ts
WHERE snapshot_ts < event_ts + INTERVAL 24 HOUR
