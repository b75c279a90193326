-- Share of each zone's pickups taken by taxis versus high-volume services, per year.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID
    FROM yellow_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND lpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID
    FROM hvfhs_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0 AND pickup_datetime IS NOT NULL
), c AS (
    SELECT PULocationID, CAST(year(pickup) AS INTEGER) AS year,
           COUNT(*) FILTER (WHERE flag = 'y') AS yellow, COUNT(*) FILTER (WHERE flag = 'g') AS green,
           COUNT(*) FILTER (WHERE flag = 'other') AS hvfhs
    FROM t GROUP BY ALL
)
SELECT PULocationID, year, yellow, green, hvfhs, CAST(yellow + green AS DOUBLE) / (yellow + green + hvfhs) AS taxi_share FROM c
