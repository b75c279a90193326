-- Trips, fare revenue, mean fare and mean kilometres per service and pickup date.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(fare_amount AS DOUBLE) AS fare, CAST(trip_distance AS DOUBLE) AS distance
    FROM yellow_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(fare_amount AS DOUBLE) AS fare, CAST(trip_distance AS DOUBLE) AS distance
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND lpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup, CAST(base_passenger_fare AS DOUBLE) AS fare, CAST(trip_miles AS DOUBLE) AS distance
    FROM hvfhs_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0 AND pickup_datetime IS NOT NULL
), k AS (
    SELECT flag, CAST(pickup AS DATE) AS pickup_date, COALESCE(CASE WHEN isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare END, 0) AS fare,
           round_even(COALESCE(CASE WHEN isnan(CAST(CAST(distance AS VARCHAR) AS DOUBLE)) THEN 0 ELSE distance END, 0) * 1.60934 * 100, 0) / 100 AS km
    FROM t
)
SELECT flag, pickup_date, COUNT(*) AS trips, CAST(SUM(CAST(fare AS DECIMAL(18,2))) AS DOUBLE) AS fare_sum,
       CAST(SUM(CAST(fare AS DECIMAL(18,2))) AS DOUBLE) / COUNT(*) AS mean_fare,
       CAST(SUM(CAST(km AS DECIMAL(18,2))) AS DOUBLE) / COUNT(*) AS mean_km
FROM k GROUP BY ALL
