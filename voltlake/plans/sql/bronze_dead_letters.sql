SELECT msg_partition, msg_offset, raw.msg_ts,
       CASE WHEN coalesce(octet_length(raw.msg_value), 0) = 0 THEN 'empty'
            WHEN NOT is_json THEN 'malformed'
            WHEN message IS NULL THEN 'not_object'
            WHEN json_type(message, '$.payload') NOT IN ('OBJECT', 'NULL')
              OR json_type(message, '$.payload.battery_percent') <> 'NULL'
                  AND battery_percent IS NULL
              OR json_type(message, '$.payload.speed_mph') <> 'NULL' AND speed_mph IS NULL
              OR json_type(message, '$.payload.odometer_miles') <> 'NULL' AND odometer_miles IS NULL
            THEN 'wrong_type' END AS reason,
       octet_length(raw.msg_value)::INTEGER AS value_bytes
FROM ${topic_objects} AS raw JOIN ${parsed_messages} USING (msg_partition, msg_offset)
WHERE reason IS NOT NULL
