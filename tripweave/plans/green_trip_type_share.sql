-- Street-hail versus dispatched green trips per month.
WITH t AS (
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(trip_type AS DOUBLE) AS trip_type
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND lpep_pickup_datetime IS NOT NULL
)
SELECT CAST(year(pickup) AS INTEGER) AS year, CAST(month(pickup) AS INTEGER) AS month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE trip_type = 1 AND NOT isnan(CAST(CAST(trip_type AS VARCHAR) AS DOUBLE))) AS street_hail,
       COUNT(*) FILTER (WHERE trip_type = 2 AND NOT isnan(CAST(CAST(trip_type AS VARCHAR) AS DOUBLE))) AS dispatch,
       COUNT(*) - COUNT(*) FILTER (WHERE trip_type = 1 AND NOT isnan(CAST(CAST(trip_type AS VARCHAR) AS DOUBLE))) - COUNT(*) FILTER (WHERE trip_type = 2 AND NOT isnan(CAST(CAST(trip_type AS VARCHAR) AS DOUBLE))) AS unknown,
       CAST(COUNT(*) FILTER (WHERE trip_type = 2 AND NOT isnan(CAST(CAST(trip_type AS VARCHAR) AS DOUBLE))) AS DOUBLE) / COUNT(*) AS dispatch_share
FROM t GROUP BY ALL
