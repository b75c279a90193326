-- Green rows the load keeps, cleaned; unlisted codes become '0'.
SELECT CAST(COALESCE(VendorID, 0) AS INTEGER) AS VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, COALESCE(store_and_fwd_flag, '0') AS store_and_fwd_flag, CASE COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(CAST(CAST(RatecodeID AS VARCHAR) AS DOUBLE)) THEN 0 ELSE RatecodeID END, 0)) AS INTEGER), 0) WHEN 0 THEN 'Not defined' WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' ELSE '0' END AS RatecodeID, CAST(COALESCE(PULocationID, 0) AS INTEGER) AS PULocationID, CAST(COALESCE(DOLocationID, 0) AS INTEGER) AS DOLocationID, COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(CAST(CAST(passenger_count AS VARCHAR) AS DOUBLE)) THEN 0 ELSE passenger_count END, 0)) AS INTEGER), 0) AS passenger_count, round_even(COALESCE(CASE WHEN isnan(CAST(CAST(trip_distance AS VARCHAR) AS DOUBLE)) THEN 0 ELSE trip_distance END, 0) * 1.60934 * 100, 0) / 100 AS trip_distance, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) AS DOUBLE) AS fare_amount, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(extra AS VARCHAR) AS DOUBLE)) THEN 0 ELSE extra END, 0) AS DOUBLE) AS extra, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(mta_tax AS VARCHAR) AS DOUBLE)) THEN 0 ELSE mta_tax END, 0) AS DOUBLE) AS mta_tax, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(tip_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE tip_amount END, 0) AS DOUBLE) AS tip_amount, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(tolls_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE tolls_amount END, 0) AS DOUBLE) AS tolls_amount, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(ehail_fee AS VARCHAR) AS DOUBLE)) THEN 0 ELSE ehail_fee END, 0) AS DOUBLE) AS ehail_fee, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(improvement_surcharge AS VARCHAR) AS DOUBLE)) THEN 0 ELSE improvement_surcharge END, 0) AS DOUBLE) AS improvement_surcharge, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(total_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE total_amount END, 0) AS DOUBLE) AS total_amount, CASE COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(CAST(CAST(payment_type AS VARCHAR) AS DOUBLE)) THEN 0 ELSE payment_type END, 0)) AS INTEGER), 0) WHEN 0 THEN 'Not defined' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE '0' END AS payment_type, CASE COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(CAST(CAST(trip_type AS VARCHAR) AS DOUBLE)) THEN 0 ELSE trip_type END, 0)) AS INTEGER), 0) WHEN 0 THEN 'Not defined' WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch' ELSE '0' END AS trip_type, CAST(COALESCE(CASE WHEN isnan(CAST(CAST(congestion_surcharge AS VARCHAR) AS DOUBLE)) THEN 0 ELSE congestion_surcharge END, 0) AS DOUBLE) AS congestion_surcharge, CAST(COALESCE(hour(lpep_pickup_datetime), 0) AS INTEGER) AS hour, CAST(COALESCE(day(lpep_pickup_datetime), 0) AS INTEGER) AS day, CAST(COALESCE(month(lpep_pickup_datetime), 0) AS INTEGER) AS month, CAST(COALESCE(year(lpep_pickup_datetime), 0) AS INTEGER) AS year, COALESCE(dayname(lpep_pickup_datetime), '0') AS day_name
FROM green_trips
WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0
