-- Trips per service and weekday name, with the smallest vendor of the group.
WITH t AS (
    SELECT 'y' AS flag, COALESCE(VendorID, 0) AS VendorID, COALESCE(dayname(tpep_pickup_datetime), '0') AS day_name
    FROM yellow_trips
    WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0
    UNION ALL
    SELECT 'g', COALESCE(VendorID, 0), COALESCE(dayname(lpep_pickup_datetime), '0')
    FROM green_trips
    WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0
    UNION ALL
    SELECT 'other', 0, COALESCE(dayname(pickup_datetime), '0')
    FROM hvfhs_trips
    WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0
)
SELECT CAST(MIN(VendorID) AS INTEGER) AS VendorID, day_name, COUNT(*) AS total_trips_per_day_name, flag
FROM t
GROUP BY flag, day_name
