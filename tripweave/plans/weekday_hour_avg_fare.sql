-- Mean fare per service, weekday and pickup hour.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(fare_amount AS DOUBLE) AS fare
    FROM yellow_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(fare_amount AS DOUBLE) AS fare
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND lpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup, CAST(base_passenger_fare AS DOUBLE) AS fare
    FROM hvfhs_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0 AND pickup_datetime IS NOT NULL
)
SELECT flag, dayname(pickup) AS day_name, CAST(hour(pickup) AS INTEGER) AS hour, COUNT(*) AS trips,
       CAST(SUM(CAST(COALESCE(CASE WHEN isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare END, 0) AS DECIMAL(18,2))) AS DOUBLE) / COUNT(*) AS avg_fare
FROM t GROUP BY ALL
