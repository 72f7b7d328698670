-- Each topic message with the fields that the declared schema reads from it.
SELECT msg_partition, msg_offset, msg_ts, msg_value,
       message ->> 'event_id' AS event_id,
       message ->> 'vehicle_id' AS vehicle_id,
       message ->> 'event_time' AS event_time,
       message ->> 'ingest_time' AS ingest_time,
       message ->> 'source' AS source,
       coalesce(json_type(message, '$.payload') = 'OBJECT', false) AS has_payload,
       CASE WHEN json_type(message, '$.payload.battery_percent') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(message ->> '$.payload.battery_percent' AS INTEGER) END
                AS battery_percent,
       CASE WHEN json_type(message, '$.payload.speed_mph') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(message ->> '$.payload.speed_mph' AS DOUBLE) END AS speed_mph,
       CASE WHEN json_type(message, '$.payload.odometer_miles') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(message ->> '$.payload.odometer_miles' AS DOUBLE) END AS odometer_miles
FROM ${topic_objects}
