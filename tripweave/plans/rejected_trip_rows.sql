-- Raw trips the loads drop at the fare check, per service and pickup month, beside those kept.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(fare_amount AS DOUBLE) AS fare
    FROM yellow_trips
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(fare_amount AS DOUBLE) AS fare
    FROM green_trips
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup, CAST(base_passenger_fare AS DOUBLE) AS fare
    FROM hvfhs_trips
), f AS (
    SELECT flag, CAST(COALESCE(year(pickup), 0) AS INTEGER) AS year, CAST(COALESCE(month(pickup), 0) AS INTEGER) AS month,
           COALESCE(CASE WHEN isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare END, 0) AS fare FROM t
)
SELECT flag, year, month, COUNT(*) FILTER (WHERE fare < 0) AS rejected,
       CAST(SUM(CAST(fare AS DECIMAL(18,2))) FILTER (WHERE fare < 0) AS DOUBLE) AS fare_sum,
       COUNT(*) FILTER (WHERE fare >= 0) AS kept
FROM f GROUP BY ALL HAVING COUNT(*) FILTER (WHERE fare < 0) > 0
