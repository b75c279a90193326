-- Distinct captured messages whose payload is not exactly one JSON object.
SELECT topic, partition, "offset", "timestamp", value
FROM (SELECT DISTINCT topic, partition, "offset", "timestamp", value FROM trip_messages)
WHERE NOT (json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) ELSE 'null' END) = 'OBJECT')
