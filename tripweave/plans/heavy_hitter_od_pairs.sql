-- The 20 most frequent pickup-dropoff zone pairs per service, counted exactly.
WITH t AS (
    SELECT 'y' AS flag, tpep_pickup_datetime AS pickup, PULocationID AS pu, DOLocationID AS dz, fare_amount AS fare FROM yellow_trips
    UNION ALL SELECT 'g', lpep_pickup_datetime, PULocationID, DOLocationID, fare_amount FROM green_trips
    UNION ALL SELECT 'other', pickup_datetime, PULocationID, DOLocationID, base_passenger_fare FROM hvfhs_trips
), c AS (
    SELECT flag, CAST(pu AS INTEGER) AS PULocationID, CAST(dz AS INTEGER) AS DOLocationID, COUNT(*) AS est_trips
    FROM t WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare END, 0) >= 0 GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY flag ORDER BY est_trips DESC, PULocationID, DOLocationID) AS rn FROM c
)
SELECT flag, PULocationID, DOLocationID, est_trips FROM r WHERE rn <= 20
