-- Trips, fare and kilometres per service and pickup day, for trips with a pickup that the loads keep.
WITH t AS (
    SELECT 'y' AS flag, tpep_pickup_datetime AS pickup, fare_amount AS fare, trip_distance AS distance FROM yellow_trips
    UNION ALL
    SELECT 'g', lpep_pickup_datetime, fare_amount, trip_distance FROM green_trips
    UNION ALL
    SELECT 'other', pickup_datetime, base_passenger_fare, trip_miles FROM hvfhs_trips
), k AS (
    SELECT flag, CAST(date_trunc('day', pickup) AS TIMESTAMP) AS bucket,
           COALESCE(CASE WHEN isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare END, 0) AS fare,
           round_even(COALESCE(CASE WHEN isnan(CAST(CAST(distance AS VARCHAR) AS DOUBLE)) THEN 0 ELSE distance END, 0) * 1.60934 * 100, 0) / 100 AS km
    FROM t WHERE pickup IS NOT NULL
)
SELECT flag, bucket, COUNT(*) AS trips,
       CAST(SUM(CAST(fare AS DECIMAL(18,2))) AS DOUBLE) AS fare_sum,
       CAST(SUM(CAST(km AS DECIMAL(18,2))) AS DOUBLE) AS distance_km
FROM k WHERE fare >= 0
GROUP BY flag, bucket
