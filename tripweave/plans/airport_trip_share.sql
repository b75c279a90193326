-- Share of trips starting or ending at an airport zone, per service and month.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID
    FROM yellow_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND lpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID
    FROM hvfhs_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0 AND pickup_datetime IS NOT NULL
), a AS (SELECT DISTINCT CAST(location_id AS INTEGER) AS id FROM taxi_zones WHERE lower(trim(service_zone)) = 'airports')
SELECT flag, CAST(year(pickup) AS INTEGER) AS year, CAST(month(pickup) AS INTEGER) AS month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE PULocationID IN (SELECT id FROM a) OR DOLocationID IN (SELECT id FROM a)) AS airport_trips,
       CAST(COUNT(*) FILTER (WHERE PULocationID IN (SELECT id FROM a) OR DOLocationID IN (SELECT id FROM a)) AS DOUBLE) / COUNT(*) AS share
FROM t GROUP BY ALL
