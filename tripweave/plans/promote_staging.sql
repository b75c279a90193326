-- Staged taxi trips promoted into the fact tables per service, year and month.
WITH s AS (
    SELECT 'y' AS flag, tpep_pickup_datetime AS pickup, PULocationID, fare_amount, year, month FROM (WITH m AS (
    SELECT DISTINCT topic, partition, "offset", value FROM trip_messages WHERE topic = 'yellow_taxi_topic'
), j AS (
    SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) ELSE 'null' END AS j FROM m
), o AS (
    SELECT CASE WHEN json_type(j) = 'OBJECT' THEN j ELSE '{}' END AS o FROM j
), raw AS (
    SELECT TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."VendorID"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."VendorID"') AS DOUBLE) END) AS INTEGER) AS VendorID, TRY_CAST(json_extract_string(o, '$."tpep_pickup_datetime"') AS TIMESTAMP) AS tpep_pickup_datetime, TRY_CAST(json_extract_string(o, '$."tpep_dropoff_datetime"') AS TIMESTAMP) AS tpep_dropoff_datetime, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."passenger_count"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."passenger_count"') AS DOUBLE) END AS passenger_count, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."trip_distance"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."trip_distance"') AS DOUBLE) END AS trip_distance, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."RatecodeID"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."RatecodeID"') AS DOUBLE) END AS RatecodeID, CASE WHEN json_extract_string(o, '$."store_and_fwd_flag"') = 'NaN' THEN NULL ELSE json_extract_string(o, '$."store_and_fwd_flag"') END AS store_and_fwd_flag, TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."PULocationID"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."PULocationID"') AS DOUBLE) END) AS INTEGER) AS PULocationID, TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."DOLocationID"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."DOLocationID"') AS DOUBLE) END) AS INTEGER) AS DOLocationID, TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."payment_type"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."payment_type"') AS DOUBLE) END) AS BIGINT) AS payment_type, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."fare_amount"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."fare_amount"') AS DOUBLE) END AS fare_amount, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."extra"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."extra"') AS DOUBLE) END AS extra, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."mta_tax"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."mta_tax"') AS DOUBLE) END AS mta_tax, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."tip_amount"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."tip_amount"') AS DOUBLE) END AS tip_amount, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."tolls_amount"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."tolls_amount"') AS DOUBLE) END AS tolls_amount, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."improvement_surcharge"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."improvement_surcharge"') AS DOUBLE) END AS improvement_surcharge, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."total_amount"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."total_amount"') AS DOUBLE) END AS total_amount, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."congestion_surcharge"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."congestion_surcharge"') AS DOUBLE) END AS congestion_surcharge, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."airport_fee"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."airport_fee"') AS DOUBLE) END AS airport_fee
    FROM o
)
SELECT CAST(COALESCE(VendorID, 0) AS INTEGER) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(passenger_count) THEN 0 ELSE passenger_count END, 0)) AS INTEGER), 0) AS passenger_count, round_even(COALESCE(CASE WHEN isnan(trip_distance) THEN 0 ELSE trip_distance END, 0) * 1.60934 * 100, 0) / 100 AS trip_distance, CASE COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(RatecodeID) THEN 0 ELSE RatecodeID END, 0)) AS INTEGER), 0) WHEN 0 THEN 'Not defined' WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' ELSE CAST(COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(RatecodeID) THEN 0 ELSE RatecodeID END, 0)) AS INTEGER), 0) AS VARCHAR) END AS RatecodeID, store_and_fwd_flag, CAST(COALESCE(PULocationID, 0) AS INTEGER) AS PULocationID, CAST(COALESCE(DOLocationID, 0) AS INTEGER) AS DOLocationID, CASE COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(payment_type) THEN 0 ELSE payment_type END, 0)) AS INTEGER), 0) WHEN 0 THEN 'Not defined' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE CAST(COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(payment_type) THEN 0 ELSE payment_type END, 0)) AS INTEGER), 0) AS VARCHAR) END AS payment_type, CAST(COALESCE(CASE WHEN isnan(fare_amount) THEN 0 ELSE fare_amount END, 0) AS DOUBLE) AS fare_amount, CAST(COALESCE(CASE WHEN isnan(extra) THEN 0 ELSE extra END, 0) AS DOUBLE) AS extra, CAST(COALESCE(CASE WHEN isnan(mta_tax) THEN 0 ELSE mta_tax END, 0) AS DOUBLE) AS mta_tax, CAST(COALESCE(CASE WHEN isnan(tip_amount) THEN 0 ELSE tip_amount END, 0) AS DOUBLE) AS tip_amount, CAST(COALESCE(CASE WHEN isnan(tolls_amount) THEN 0 ELSE tolls_amount END, 0) AS DOUBLE) AS tolls_amount, CAST(COALESCE(CASE WHEN isnan(improvement_surcharge) THEN 0 ELSE improvement_surcharge END, 0) AS DOUBLE) AS improvement_surcharge, CAST(COALESCE(CASE WHEN isnan(total_amount) THEN 0 ELSE total_amount END, 0) AS DOUBLE) AS total_amount, CAST(COALESCE(CASE WHEN isnan(congestion_surcharge) THEN 0 ELSE congestion_surcharge END, 0) AS DOUBLE) AS congestion_surcharge, CAST(COALESCE(CASE WHEN isnan(airport_fee) THEN 0 ELSE airport_fee END, 0) AS DOUBLE) AS airport_fee, CAST(COALESCE(hour(tpep_pickup_datetime), 0) AS INTEGER) AS hour, CAST(COALESCE(day(tpep_pickup_datetime), 0) AS INTEGER) AS day, CAST(COALESCE(month(tpep_pickup_datetime), 0) AS INTEGER) AS month, CAST(COALESCE(year(tpep_pickup_datetime), 0) AS INTEGER) AS year, dayname(tpep_pickup_datetime) AS day_name FROM raw WHERE COALESCE(CASE WHEN isnan(fare_amount) THEN 0 ELSE fare_amount END, 0) >= 0) y
    UNION ALL
    SELECT 'g', lpep_pickup_datetime, PULocationID, fare_amount, year, month FROM (WITH m AS (
    SELECT DISTINCT topic, partition, "offset", value FROM trip_messages WHERE topic = 'green_taxi_topic'
), j AS (
    SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) ELSE 'null' END AS j FROM m
), o AS (
    SELECT CASE WHEN json_type(j) = 'OBJECT' THEN j ELSE '{}' END AS o FROM j
), raw AS (
    SELECT TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."VendorID"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."VendorID"') AS DOUBLE) END) AS INTEGER) AS VendorID, TRY_CAST(json_extract_string(o, '$."lpep_pickup_datetime"') AS TIMESTAMP) AS lpep_pickup_datetime, TRY_CAST(json_extract_string(o, '$."lpep_dropoff_datetime"') AS TIMESTAMP) AS lpep_dropoff_datetime, CASE WHEN json_extract_string(o, '$."store_and_fwd_flag"') = 'NaN' THEN NULL ELSE json_extract_string(o, '$."store_and_fwd_flag"') END AS store_and_fwd_flag, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."RatecodeID"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."RatecodeID"') AS DOUBLE) END AS RatecodeID, TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."PULocationID"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."PULocationID"') AS DOUBLE) END) AS INTEGER) AS PULocationID, TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."DOLocationID"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."DOLocationID"') AS DOUBLE) END) AS INTEGER) AS DOLocationID, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."passenger_count"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."passenger_count"') AS DOUBLE) END AS passenger_count, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."trip_distance"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."trip_distance"') AS DOUBLE) END AS trip_distance, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."fare_amount"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."fare_amount"') AS DOUBLE) END AS fare_amount, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."extra"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."extra"') AS DOUBLE) END AS extra, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."mta_tax"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."mta_tax"') AS DOUBLE) END AS mta_tax, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."tip_amount"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."tip_amount"') AS DOUBLE) END AS tip_amount, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."tolls_amount"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."tolls_amount"') AS DOUBLE) END AS tolls_amount, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."ehail_fee"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."ehail_fee"') AS DOUBLE) END AS ehail_fee, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."improvement_surcharge"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."improvement_surcharge"') AS DOUBLE) END AS improvement_surcharge, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."total_amount"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."total_amount"') AS DOUBLE) END AS total_amount, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."payment_type"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."payment_type"') AS DOUBLE) END AS payment_type, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."trip_type"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."trip_type"') AS DOUBLE) END AS trip_type, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."congestion_surcharge"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."congestion_surcharge"') AS DOUBLE) END AS congestion_surcharge
    FROM o
)
SELECT CAST(COALESCE(VendorID, 0) AS INTEGER) AS VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, CASE COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(RatecodeID) THEN 0 ELSE RatecodeID END, 0)) AS INTEGER), 0) WHEN 0 THEN 'Not defined' WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' ELSE CAST(COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(RatecodeID) THEN 0 ELSE RatecodeID END, 0)) AS INTEGER), 0) AS VARCHAR) END AS RatecodeID, CAST(COALESCE(PULocationID, 0) AS INTEGER) AS PULocationID, CAST(COALESCE(DOLocationID, 0) AS INTEGER) AS DOLocationID, COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(passenger_count) THEN 0 ELSE passenger_count END, 0)) AS INTEGER), 0) AS passenger_count, round_even(COALESCE(CASE WHEN isnan(trip_distance) THEN 0 ELSE trip_distance END, 0) * 1.60934 * 100, 0) / 100 AS trip_distance, CAST(COALESCE(CASE WHEN isnan(fare_amount) THEN 0 ELSE fare_amount END, 0) AS DOUBLE) AS fare_amount, CAST(COALESCE(CASE WHEN isnan(extra) THEN 0 ELSE extra END, 0) AS DOUBLE) AS extra, CAST(COALESCE(CASE WHEN isnan(mta_tax) THEN 0 ELSE mta_tax END, 0) AS DOUBLE) AS mta_tax, CAST(COALESCE(CASE WHEN isnan(tip_amount) THEN 0 ELSE tip_amount END, 0) AS DOUBLE) AS tip_amount, CAST(COALESCE(CASE WHEN isnan(tolls_amount) THEN 0 ELSE tolls_amount END, 0) AS DOUBLE) AS tolls_amount, CAST(COALESCE(CASE WHEN isnan(ehail_fee) THEN 0 ELSE ehail_fee END, 0) AS DOUBLE) AS ehail_fee, CAST(COALESCE(CASE WHEN isnan(improvement_surcharge) THEN 0 ELSE improvement_surcharge END, 0) AS DOUBLE) AS improvement_surcharge, CAST(COALESCE(CASE WHEN isnan(total_amount) THEN 0 ELSE total_amount END, 0) AS DOUBLE) AS total_amount, CASE COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(payment_type) THEN 0 ELSE payment_type END, 0)) AS INTEGER), 0) WHEN 0 THEN 'Not defined' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE CAST(COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(payment_type) THEN 0 ELSE payment_type END, 0)) AS INTEGER), 0) AS VARCHAR) END AS payment_type, CASE COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(trip_type) THEN 0 ELSE trip_type END, 0)) AS INTEGER), 0) WHEN 0 THEN 'Not defined' WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch' ELSE CAST(COALESCE(CAST(trunc(COALESCE(CASE WHEN isnan(trip_type) THEN 0 ELSE trip_type END, 0)) AS INTEGER), 0) AS VARCHAR) END AS trip_type, CAST(COALESCE(CASE WHEN isnan(congestion_surcharge) THEN 0 ELSE congestion_surcharge END, 0) AS DOUBLE) AS congestion_surcharge, CAST(COALESCE(hour(lpep_pickup_datetime), 0) AS INTEGER) AS hour, CAST(COALESCE(day(lpep_pickup_datetime), 0) AS INTEGER) AS day, CAST(COALESCE(month(lpep_pickup_datetime), 0) AS INTEGER) AS month, CAST(COALESCE(year(lpep_pickup_datetime), 0) AS INTEGER) AS year, dayname(lpep_pickup_datetime) AS day_name FROM raw WHERE COALESCE(CASE WHEN isnan(fare_amount) THEN 0 ELSE fare_amount END, 0) >= 0) g
)
SELECT flag, year, month, COUNT(*) AS promoted FROM s GROUP BY ALL
