-- Distinct messages and malformed messages per topic and UTC arrival hour.
WITH m AS (
    SELECT DISTINCT topic, partition, "offset", "timestamp", value FROM trip_messages
)
SELECT topic, date_trunc('hour', "timestamp") AS arrival_hour, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE NOT (json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) ELSE 'null' END) = 'OBJECT')) AS malformed,
       CAST(COUNT(*) FILTER (WHERE NOT (json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) ELSE 'null' END) = 'OBJECT')) AS DOUBLE) / COUNT(*) AS malformed_share
FROM m GROUP BY ALL
