-- Each topic message with its text, whether that is valid JSON, and the JSON if it is an object.
SELECT *, CASE WHEN is_json THEN if(json_type(text) = 'OBJECT', text::JSON, NULL) END AS message
FROM (
    SELECT *, coalesce(json_valid(text), false) AS is_json
    FROM (SELECT *, try(decode(msg_value)) AS text FROM telemetry_topic)
)
