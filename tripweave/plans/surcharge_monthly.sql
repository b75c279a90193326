-- Congestion surcharge and airport fee totals per service and month.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge, CAST(airport_fee AS DOUBLE) AS airport_fee
    FROM yellow_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge, CAST(NULL AS DOUBLE) AS airport_fee
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND lpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup, CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge, CAST(airport_fee AS DOUBLE) AS airport_fee
    FROM hvfhs_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0 AND pickup_datetime IS NOT NULL
)
SELECT flag, CAST(year(pickup) AS INTEGER) AS year, CAST(month(pickup) AS INTEGER) AS month, COUNT(*) AS trips,
       CAST(SUM(CAST(COALESCE(CASE WHEN isnan(CAST(CAST(congestion_surcharge AS VARCHAR) AS DOUBLE)) THEN 0 ELSE congestion_surcharge END, 0) AS DECIMAL(18,2))) AS DOUBLE) AS congestion_sum,
       CAST(SUM(CAST(COALESCE(CASE WHEN isnan(CAST(CAST(airport_fee AS VARCHAR) AS DOUBLE)) THEN 0 ELSE airport_fee END, 0) AS DECIMAL(18,2))) AS DOUBLE) AS airport_sum,
       COUNT(*) FILTER (WHERE COALESCE(CASE WHEN isnan(CAST(CAST(congestion_surcharge AS VARCHAR) AS DOUBLE)) THEN 0 ELSE congestion_surcharge END, 0) > 0) AS charged_congestion
FROM t GROUP BY ALL
