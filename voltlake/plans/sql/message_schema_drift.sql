WITH objects AS (
    SELECT 'message' AS scope, message AS object, msg_ts FROM ${topic_objects}
    UNION ALL
    SELECT 'payload', message -> 'payload', msg_ts FROM ${topic_objects}
    WHERE json_type(message, '$.payload') = 'OBJECT'
), fields AS (
    SELECT *, json_type(object, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS field_name FROM objects)
)
SELECT scope, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       if(scope = 'message',
          field_name IN ('event_id', 'vehicle_id', 'event_time', 'ingest_time', 'source',
              'payload'),
          field_name IN ('battery_percent', 'speed_mph', 'odometer_miles')) AS declared,
       count(*) AS messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM fields
GROUP BY ALL
