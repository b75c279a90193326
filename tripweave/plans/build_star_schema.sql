-- Trips and fares per member of each dimension, counted from the raw tables.
WITH raw AS (
    SELECT 'y' AS flag, tpep_pickup_datetime AS pickup, PULocationID AS pu, DOLocationID AS dz, CAST(payment_type AS DOUBLE) AS pay, CAST(RatecodeID AS DOUBLE) AS rate, fare_amount AS fare FROM yellow_trips
    UNION ALL SELECT 'y', tpep_pickup_datetime, PULocationID, DOLocationID, CAST(payment_type AS DOUBLE), CAST(RateCodeID AS DOUBLE), fare_amount FROM yellow_trips_legacy
    UNION ALL SELECT 'g', lpep_pickup_datetime, PULocationID, DOLocationID, CAST(payment_type AS DOUBLE), CAST(RatecodeID AS DOUBLE), fare_amount FROM green_trips
    UNION ALL SELECT 'other', pickup_datetime, PULocationID, DOLocationID, 0, 0, base_passenger_fare FROM hvfhs_trips
), filled AS (
    SELECT flag, pickup, COALESCE(pu, 0) AS pu, COALESCE(dz, 0) AS dz,
           CAST(trunc(COALESCE(CASE WHEN isnan(CAST(CAST(pay AS VARCHAR) AS DOUBLE)) THEN 0 ELSE pay END, 0)) AS INTEGER) AS pay,
           CAST(trunc(COALESCE(CASE WHEN isnan(CAST(CAST(rate AS VARCHAR) AS DOUBLE)) THEN 0 ELSE rate END, 0)) AS INTEGER) AS rate,
           COALESCE(CASE WHEN isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare END, 0) AS fare
    FROM raw
), facts AS (
    SELECT flag, fare, COALESCE(strftime(pickup, '%Y-%m-%d'), 'unknown') AS pickup_date, CAST(pu AS VARCHAR) AS pickup_zone, CAST(dz AS VARCHAR) AS dropoff_zone,
           CASE pay WHEN 0 THEN 'Not defined' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute'
                    WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE CASE WHEN flag = 'g' THEN '0' ELSE CAST(pay AS VARCHAR) END END AS payment_type,
           CASE rate WHEN 0 THEN 'Not defined' WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester'
                     WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' ELSE CASE WHEN flag = 'g' THEN '0' ELSE CAST(rate AS VARCHAR) END END AS rate_code
    FROM filled WHERE fare >= 0
), used AS (
    SELECT 'pickup_date' AS dimension, pickup_date AS member, flag, fare FROM facts
    UNION ALL SELECT 'pickup_zone', pickup_zone, flag, fare FROM facts
    UNION ALL SELECT 'dropoff_zone', dropoff_zone, flag, fare FROM facts
    UNION ALL SELECT 'payment_type', payment_type, flag, fare FROM facts
    UNION ALL SELECT 'rate_code', rate_code, flag, fare FROM facts
), zones AS (
    SELECT CAST(location_id AS VARCHAR) AS member, min(COALESCE(NULLIF(regexp_replace(borough, '^\s+|\s+$', '', 'g'), ''), 'Unknown')) AS borough
    FROM taxi_zones GROUP BY ALL
)
SELECT dimension, member, flag, CASE WHEN dimension LIKE '%zone' THEN COALESCE(any_value(z.borough), 'Unknown') END AS borough,
       COUNT(*) AS trips, CAST(SUM(CAST(round(fare * 100) AS BIGINT)) AS DOUBLE) / 100 AS fare_sum
FROM used LEFT JOIN zones z USING (member) GROUP BY dimension, member, flag
