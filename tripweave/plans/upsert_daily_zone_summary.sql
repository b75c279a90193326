-- Daily per-zone summary of trips the loads keep, over all three services.
WITH t AS (
    SELECT 'y' AS flag, tpep_pickup_datetime AS pickup, PULocationID, fare_amount AS fare FROM yellow_trips
    UNION ALL SELECT 'g', lpep_pickup_datetime, PULocationID, fare_amount FROM green_trips
    UNION ALL SELECT 'other', pickup_datetime, PULocationID, base_passenger_fare FROM hvfhs_trips
)
SELECT flag, CAST(pickup AS DATE) AS pickup_date, CAST(PULocationID AS INTEGER) AS PULocationID, COUNT(*) AS trips,
       CAST(SUM(CAST(COALESCE(CASE WHEN isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare END, 0) AS DECIMAL(18,2))) AS DOUBLE) AS fare_sum
FROM t WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare END, 0) >= 0 AND pickup IS NOT NULL
GROUP BY ALL
