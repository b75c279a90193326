-- Trips and fares by year, service and pickup borough with every subtotal above.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(fare_amount AS DOUBLE) AS fare
    FROM yellow_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(fare_amount AS DOUBLE) AS fare
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND lpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(base_passenger_fare AS DOUBLE) AS fare
    FROM hvfhs_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0 AND pickup_datetime IS NOT NULL
), b AS (
    SELECT CAST(year(t.pickup) AS INTEGER) AS year, t.flag, COALESCE(trim(z.borough), 'Unknown') AS borough, COALESCE(CASE WHEN isnan(CAST(CAST(t.fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE t.fare END, 0) AS fare
    FROM t LEFT JOIN taxi_zones z ON t.PULocationID = z.location_id
)
SELECT CAST(CASE grouping(year, flag, borough) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       year, flag, borough, COUNT(*) AS trips, CAST(SUM(CAST(fare AS DECIMAL(18,2))) AS DOUBLE) AS fare_sum
FROM b GROUP BY ROLLUP (year, flag, borough)
