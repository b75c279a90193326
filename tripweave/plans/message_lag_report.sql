-- Distinct messages per topic and UTC arrival date, with the lag from the New York wall-clock dropoff to arrival.
WITH m AS (
    SELECT DISTINCT topic, partition, "offset", "timestamp", value FROM trip_messages
), j AS (
    SELECT topic, "timestamp", CASE WHEN json_valid(decode(value)) THEN decode(value) ELSE 'null' END AS j FROM m
), o AS (
    SELECT topic, "timestamp", CASE WHEN json_type(j) = 'OBJECT' THEN j ELSE '{}' END AS o FROM j
), d AS (
    SELECT topic, "timestamp",
           TRY_CAST(CASE topic
               WHEN 'yellow_taxi_topic' THEN json_extract_string(o, '$.tpep_dropoff_datetime')
               WHEN 'green_taxi_topic' THEN json_extract_string(o, '$.lpep_dropoff_datetime')
               WHEN 'forhire_vehicle_topic' THEN json_extract_string(o, '$.dropOff_datetime')
           END AS TIMESTAMP) AS dropoff
    FROM o
), l AS (
    SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_date,
           epoch("timestamp") - epoch(timezone('America/New_York', dropoff)) AS lag
    FROM d
)
SELECT topic, arrival_date, COUNT(*) AS messages, COUNT(lag) AS with_dropoff, AVG(lag) AS mean_lag_seconds,
       MAX(lag) AS max_lag_seconds, COUNT(*) FILTER (WHERE lag > 3600) AS late
FROM l GROUP BY ALL
