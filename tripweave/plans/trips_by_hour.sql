-- Trips per service, vendor and pickup hour over the rows the loads keep.
WITH t AS (
    SELECT 'y' AS flag, COALESCE(VendorID, 0) AS VendorID, COALESCE(hour(tpep_pickup_datetime), 0) AS hour
    FROM yellow_trips
    WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0
    UNION ALL
    SELECT 'g', COALESCE(VendorID, 0), COALESCE(hour(lpep_pickup_datetime), 0)
    FROM green_trips
    WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0
    UNION ALL
    SELECT 'other', 0, COALESCE(hour(pickup_datetime), 0)
    FROM hvfhs_trips
    WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0
)
SELECT CAST(VendorID AS INTEGER) AS VendorID, CAST(hour AS INTEGER) AS hour,
       COUNT(*) AS total_trips_per_hour, flag
FROM t
GROUP BY flag, VendorID, hour
