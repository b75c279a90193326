-- Trips per payment method per taxi service and month, with each method's share.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(CAST(payment_type AS DOUBLE) AS DOUBLE) AS payment_type
    FROM yellow_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(payment_type AS DOUBLE) AS payment_type
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND lpep_pickup_datetime IS NOT NULL
), c AS (
    SELECT flag, CAST(year(pickup) AS INTEGER) AS year, CAST(month(pickup) AS INTEGER) AS month,
           CASE WHEN NOT (payment_type IS NOT NULL AND NOT isnan(CAST(CAST(payment_type AS VARCHAR) AS DOUBLE))) THEN 'Not defined' ELSE CASE CAST(trunc(payment_type) AS INTEGER) WHEN 0 THEN 'Not defined' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE CAST(CAST(trunc(payment_type) AS INTEGER) AS VARCHAR) END END AS payment, COUNT(*) AS trips
    FROM t GROUP BY ALL
)
SELECT flag, year, month, payment, trips, CAST(trips AS DOUBLE) / SUM(trips) OVER (PARTITION BY flag, year, month) AS share FROM c
