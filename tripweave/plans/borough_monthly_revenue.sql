-- Taxi trips, fares and total charges per pickup borough, service and month.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(fare_amount AS DOUBLE) AS fare, CAST(total_amount AS DOUBLE) AS total_amount
    FROM yellow_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(fare_amount AS DOUBLE) AS fare, CAST(total_amount AS DOUBLE) AS total_amount
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND lpep_pickup_datetime IS NOT NULL
)
SELECT COALESCE(trim(z.borough), 'Unknown') AS borough, t.flag, CAST(year(t.pickup) AS INTEGER) AS year, CAST(month(t.pickup) AS INTEGER) AS month,
       COUNT(*) AS trips, CAST(SUM(CAST(COALESCE(CASE WHEN isnan(CAST(CAST(t.fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE t.fare END, 0) AS DECIMAL(18,2))) AS DOUBLE) AS fare_sum,
       CAST(SUM(CAST(COALESCE(CASE WHEN isnan(CAST(CAST(t.total_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE t.total_amount END, 0) AS DECIMAL(18,2))) AS DOUBLE) AS total_sum
FROM t LEFT JOIN taxi_zones z ON t.PULocationID = z.location_id
GROUP BY ALL
