-- What becomes of every taxi message, per service and UTC arrival date.
WITH messages AS (
    SELECT DISTINCT topic, partition, "offset", "timestamp", value FROM trip_messages WHERE topic IN ('yellow_taxi_topic', 'green_taxi_topic')
), parsed AS (
    SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS trip FROM messages
), judged AS (
    SELECT *, COALESCE(CASE WHEN isnan(TRY_CAST(json_extract_string(trip, '$."fare_amount"') AS DOUBLE)) THEN 0
                            ELSE TRY_CAST(json_extract_string(trip, '$."fare_amount"') AS DOUBLE) END, 0) AS fare FROM parsed
)
SELECT CASE topic WHEN 'yellow_taxi_topic' THEN 'y' ELSE 'g' END AS flag, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS arrival_date, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE trip IS NULL) AS quarantined, COUNT(*) FILTER (WHERE trip IS NOT NULL AND fare < 0) AS rejected,
       COUNT(*) FILTER (WHERE trip IS NOT NULL AND fare >= 0) AS staged
FROM judged GROUP BY ALL
