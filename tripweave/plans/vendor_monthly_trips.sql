-- Trips and fare revenue per taxi vendor and month.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(VendorID AS INTEGER) AS VendorID, CAST(fare_amount AS DOUBLE) AS fare
    FROM yellow_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(VendorID AS INTEGER) AS VendorID, CAST(fare_amount AS DOUBLE) AS fare
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND lpep_pickup_datetime IS NOT NULL
)
SELECT flag, VendorID, CAST(year(pickup) AS INTEGER) AS year, CAST(month(pickup) AS INTEGER) AS month, COUNT(*) AS trips,
       CAST(SUM(CAST(COALESCE(CASE WHEN isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare END, 0) AS DECIMAL(18,2))) AS DOUBLE) AS fare_sum
FROM t GROUP BY ALL
