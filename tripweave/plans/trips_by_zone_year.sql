-- Trips per service, vendor, pickup year and pickup zone.
WITH t AS (
    SELECT 'y' AS flag, COALESCE(VendorID, 0) AS VendorID, COALESCE(year(tpep_pickup_datetime), 0) AS year,
           COALESCE(PULocationID, 0) AS PULocationID
    FROM yellow_trips
    WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0
    UNION ALL
    SELECT 'g', COALESCE(VendorID, 0), COALESCE(year(lpep_pickup_datetime), 0), COALESCE(PULocationID, 0)
    FROM green_trips
    WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0
    UNION ALL
    SELECT 'other', 0, COALESCE(year(pickup_datetime), 0), COALESCE(PULocationID, 0)
    FROM hvfhs_trips
    WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0
)
SELECT CAST(VendorID AS INTEGER) AS VendorID, CAST(year AS INTEGER) AS year,
       CAST(PULocationID AS INTEGER) AS PULocationID, COUNT(*) AS total_trip, flag
FROM t
GROUP BY flag, VendorID, year, PULocationID
