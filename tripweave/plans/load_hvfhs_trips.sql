-- High-volume rows the load keeps, cleaned, with licence, base, request and flag columns dropped.
SELECT pickup_datetime, dropoff_datetime, CAST(COALESCE(PULocationID, 0) AS INTEGER) AS PULocationID, CAST(COALESCE(DOLocationID, 0) AS INTEGER) AS DOLocationID, round_even(COALESCE(CASE WHEN isnan(CAST(CAST(trip_miles AS VARCHAR) AS DOUBLE)) THEN 0 ELSE trip_miles END, 0) * 1.60934 * 100, 0) / 100 AS trip_miles, CAST(COALESCE(trip_time, 0) AS INTEGER) AS trip_time, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) AS DOUBLE) AS base_passenger_fare, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(tolls AS VARCHAR) AS DOUBLE)) THEN 0 ELSE tolls END, 0) AS DOUBLE) AS tolls, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(bcf AS VARCHAR) AS DOUBLE)) THEN 0 ELSE bcf END, 0) AS DOUBLE) AS bcf, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(sales_tax AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sales_tax END, 0) AS DOUBLE) AS sales_tax, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(congestion_surcharge AS VARCHAR) AS DOUBLE)) THEN 0 ELSE congestion_surcharge END, 0) AS DOUBLE) AS congestion_surcharge, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(airport_fee AS VARCHAR) AS DOUBLE)) THEN 0 ELSE airport_fee END, 0) AS DOUBLE) AS airport_fee, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(tips AS VARCHAR) AS DOUBLE)) THEN 0 ELSE tips END, 0) AS DOUBLE) AS tips, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(driver_pay AS VARCHAR) AS DOUBLE)) THEN 0 ELSE driver_pay END, 0) AS DOUBLE) AS driver_pay, CAST(COALESCE(hour(pickup_datetime), 0) AS INTEGER) AS hour, CAST(COALESCE(day(pickup_datetime), 0) AS INTEGER) AS day, CAST(COALESCE(month(pickup_datetime), 0) AS INTEGER) AS month, CAST(COALESCE(year(pickup_datetime), 0) AS INTEGER) AS year, COALESCE(dayname(pickup_datetime), '0') AS day_name
FROM hvfhs_trips
WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0
