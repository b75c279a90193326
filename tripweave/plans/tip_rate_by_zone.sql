-- Tip as a share of fare on card-paid taxi trips, per pickup zone and year.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(CAST(payment_type AS DOUBLE) AS DOUBLE) AS payment_type, CAST(fare_amount AS DOUBLE) AS fare, CAST(tip_amount AS DOUBLE) AS tip
    FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(payment_type AS DOUBLE) AS payment_type, CAST(fare_amount AS DOUBLE) AS fare, CAST(tip_amount AS DOUBLE) AS tip
    FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL
)
SELECT flag, PULocationID, CAST(year(pickup) AS INTEGER) AS year, COUNT(*) AS trips,
       CAST(SUM(CAST(COALESCE(CASE WHEN isnan(CAST(CAST(tip AS VARCHAR) AS DOUBLE)) THEN 0 ELSE tip END, 0) AS DECIMAL(18,2))) AS DOUBLE) AS tip_sum, CAST(SUM(CAST(fare AS DECIMAL(18,2))) AS DOUBLE) AS fare_sum,
       CAST(SUM(CAST(COALESCE(CASE WHEN isnan(CAST(CAST(tip AS VARCHAR) AS DOUBLE)) THEN 0 ELSE tip END, 0) AS DECIMAL(18,2))) AS DOUBLE) / CAST(SUM(CAST(fare AS DECIMAL(18,2))) AS DOUBLE) AS tip_rate
FROM t WHERE payment_type = 1 AND (fare IS NOT NULL AND NOT isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE))) AND fare > 0
GROUP BY ALL
