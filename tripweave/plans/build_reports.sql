-- The monthly fare comparison returned after storing the reports.
WITH t AS (
    SELECT 'y' AS flag, COALESCE(month(tpep_pickup_datetime), 0) AS month,
           COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) AS fare
    FROM yellow_trips
    UNION ALL
    SELECT 'g', COALESCE(month(lpep_pickup_datetime), 0),
           COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0)
    FROM green_trips
), m AS (
    SELECT flag, month, SUM(CAST(fare AS DECIMAL(18,2))) AS fare_sum, COUNT(*) AS trips
    FROM t WHERE fare >= 0
    GROUP BY flag, month
)
SELECT CAST(month AS INTEGER) AS month,
       CAST(fare_sum AS DOUBLE) / trips AS avg_per_month,
       CAST(SUM(fare_sum) OVER (PARTITION BY flag) AS DOUBLE) / SUM(trips) OVER (PARTITION BY flag) AS avg_fare_total,
       flag
FROM m
