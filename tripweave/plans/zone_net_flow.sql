-- Pickups, dropoffs and net inflow per zone and day across all services.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID
    FROM yellow_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup, CAST(dropoff_datetime AS TIMESTAMP) AS dropoff, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID
    FROM hvfhs_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0
), e AS (
    SELECT PULocationID AS location_id, CAST(pickup AS DATE) AS day, 1 AS p, 0 AS d FROM t
    WHERE pickup IS NOT NULL AND PULocationID IS NOT NULL
    UNION ALL
    SELECT DOLocationID, CAST(dropoff AS DATE), 0, 1 FROM t WHERE dropoff IS NOT NULL AND DOLocationID IS NOT NULL
)
SELECT location_id, day, CAST(SUM(p) AS BIGINT) AS pickups, CAST(SUM(d) AS BIGINT) AS dropoffs,
       CAST(SUM(d) - SUM(p) AS BIGINT) AS net_inflow
FROM e GROUP BY ALL
