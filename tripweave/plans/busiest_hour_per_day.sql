-- Per service and pickup date, the hour with the most trips (earliest on ties).
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup
    FROM yellow_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND lpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup
    FROM hvfhs_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0 AND pickup_datetime IS NOT NULL
), h AS (
    SELECT flag, CAST(pickup AS DATE) AS pickup_date, CAST(hour(pickup) AS INTEGER) AS hour, COUNT(*) AS trips FROM t GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY flag, pickup_date ORDER BY trips DESC, hour ASC) AS rn,
           SUM(trips) OVER (PARTITION BY flag, pickup_date) AS day_trips
    FROM h
)
SELECT flag, pickup_date, hour AS peak_hour, trips AS peak_trips, CAST(day_trips AS BIGINT) AS day_trips FROM r WHERE rn = 1
