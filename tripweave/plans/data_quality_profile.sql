-- Rows, nulls, NaN, zeros, negatives and blanks for every column of the raw trip tables.
SELECT 'yellow_trips' AS table_name, 'VendorID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "VendorID" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "VendorID" IS NOT NULL AND "VendorID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "VendorID" IS NOT NULL AND "VendorID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'tpep_pickup_datetime' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "tpep_pickup_datetime" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'tpep_dropoff_datetime' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "tpep_dropoff_datetime" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'passenger_count' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "passenger_count" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("passenger_count" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "passenger_count" IS NOT NULL AND NOT isnan(CAST(CAST("passenger_count" AS VARCHAR) AS DOUBLE)) AND "passenger_count" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "passenger_count" IS NOT NULL AND NOT isnan(CAST(CAST("passenger_count" AS VARCHAR) AS DOUBLE)) AND "passenger_count" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'trip_distance' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "trip_distance" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("trip_distance" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "trip_distance" IS NOT NULL AND NOT isnan(CAST(CAST("trip_distance" AS VARCHAR) AS DOUBLE)) AND "trip_distance" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "trip_distance" IS NOT NULL AND NOT isnan(CAST(CAST("trip_distance" AS VARCHAR) AS DOUBLE)) AND "trip_distance" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'RatecodeID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "RatecodeID" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("RatecodeID" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "RatecodeID" IS NOT NULL AND NOT isnan(CAST(CAST("RatecodeID" AS VARCHAR) AS DOUBLE)) AND "RatecodeID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "RatecodeID" IS NOT NULL AND NOT isnan(CAST(CAST("RatecodeID" AS VARCHAR) AS DOUBLE)) AND "RatecodeID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'store_and_fwd_flag' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "store_and_fwd_flag" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(COUNT(*) FILTER (WHERE regexp_full_match("store_and_fwd_flag", '\s*')) AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'PULocationID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "PULocationID" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "PULocationID" IS NOT NULL AND "PULocationID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "PULocationID" IS NOT NULL AND "PULocationID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'DOLocationID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "DOLocationID" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "DOLocationID" IS NOT NULL AND "DOLocationID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "DOLocationID" IS NOT NULL AND "DOLocationID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'payment_type' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "payment_type" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "payment_type" IS NOT NULL AND "payment_type" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "payment_type" IS NOT NULL AND "payment_type" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'fare_amount' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "fare_amount" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("fare_amount" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "fare_amount" IS NOT NULL AND NOT isnan(CAST(CAST("fare_amount" AS VARCHAR) AS DOUBLE)) AND "fare_amount" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "fare_amount" IS NOT NULL AND NOT isnan(CAST(CAST("fare_amount" AS VARCHAR) AS DOUBLE)) AND "fare_amount" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'extra' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "extra" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("extra" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "extra" IS NOT NULL AND NOT isnan(CAST(CAST("extra" AS VARCHAR) AS DOUBLE)) AND "extra" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "extra" IS NOT NULL AND NOT isnan(CAST(CAST("extra" AS VARCHAR) AS DOUBLE)) AND "extra" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'mta_tax' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "mta_tax" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("mta_tax" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "mta_tax" IS NOT NULL AND NOT isnan(CAST(CAST("mta_tax" AS VARCHAR) AS DOUBLE)) AND "mta_tax" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "mta_tax" IS NOT NULL AND NOT isnan(CAST(CAST("mta_tax" AS VARCHAR) AS DOUBLE)) AND "mta_tax" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'tip_amount' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "tip_amount" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("tip_amount" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "tip_amount" IS NOT NULL AND NOT isnan(CAST(CAST("tip_amount" AS VARCHAR) AS DOUBLE)) AND "tip_amount" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "tip_amount" IS NOT NULL AND NOT isnan(CAST(CAST("tip_amount" AS VARCHAR) AS DOUBLE)) AND "tip_amount" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'tolls_amount' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "tolls_amount" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("tolls_amount" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "tolls_amount" IS NOT NULL AND NOT isnan(CAST(CAST("tolls_amount" AS VARCHAR) AS DOUBLE)) AND "tolls_amount" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "tolls_amount" IS NOT NULL AND NOT isnan(CAST(CAST("tolls_amount" AS VARCHAR) AS DOUBLE)) AND "tolls_amount" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'improvement_surcharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "improvement_surcharge" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("improvement_surcharge" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "improvement_surcharge" IS NOT NULL AND NOT isnan(CAST(CAST("improvement_surcharge" AS VARCHAR) AS DOUBLE)) AND "improvement_surcharge" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "improvement_surcharge" IS NOT NULL AND NOT isnan(CAST(CAST("improvement_surcharge" AS VARCHAR) AS DOUBLE)) AND "improvement_surcharge" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'total_amount' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "total_amount" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("total_amount" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "total_amount" IS NOT NULL AND NOT isnan(CAST(CAST("total_amount" AS VARCHAR) AS DOUBLE)) AND "total_amount" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "total_amount" IS NOT NULL AND NOT isnan(CAST(CAST("total_amount" AS VARCHAR) AS DOUBLE)) AND "total_amount" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'congestion_surcharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "congestion_surcharge" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("congestion_surcharge" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "congestion_surcharge" IS NOT NULL AND NOT isnan(CAST(CAST("congestion_surcharge" AS VARCHAR) AS DOUBLE)) AND "congestion_surcharge" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "congestion_surcharge" IS NOT NULL AND NOT isnan(CAST(CAST("congestion_surcharge" AS VARCHAR) AS DOUBLE)) AND "congestion_surcharge" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips' AS table_name, 'airport_fee' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "airport_fee" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("airport_fee" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "airport_fee" IS NOT NULL AND NOT isnan(CAST(CAST("airport_fee" AS VARCHAR) AS DOUBLE)) AND "airport_fee" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "airport_fee" IS NOT NULL AND NOT isnan(CAST(CAST("airport_fee" AS VARCHAR) AS DOUBLE)) AND "airport_fee" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'VendorID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "VendorID" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "VendorID" IS NOT NULL AND "VendorID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "VendorID" IS NOT NULL AND "VendorID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'tpep_pickup_datetime' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "tpep_pickup_datetime" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'tpep_dropoff_datetime' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "tpep_dropoff_datetime" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'passenger_count' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "passenger_count" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "passenger_count" IS NOT NULL AND "passenger_count" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "passenger_count" IS NOT NULL AND "passenger_count" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'trip_distance' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "trip_distance" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("trip_distance" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "trip_distance" IS NOT NULL AND NOT isnan(CAST(CAST("trip_distance" AS VARCHAR) AS DOUBLE)) AND "trip_distance" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "trip_distance" IS NOT NULL AND NOT isnan(CAST(CAST("trip_distance" AS VARCHAR) AS DOUBLE)) AND "trip_distance" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'RateCodeID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "RateCodeID" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "RateCodeID" IS NOT NULL AND "RateCodeID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "RateCodeID" IS NOT NULL AND "RateCodeID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'store_and_fwd_flag' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "store_and_fwd_flag" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(COUNT(*) FILTER (WHERE regexp_full_match("store_and_fwd_flag", '\s*')) AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'PULocationID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "PULocationID" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "PULocationID" IS NOT NULL AND "PULocationID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "PULocationID" IS NOT NULL AND "PULocationID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'DOLocationID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "DOLocationID" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "DOLocationID" IS NOT NULL AND "DOLocationID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "DOLocationID" IS NOT NULL AND "DOLocationID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'payment_type' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "payment_type" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "payment_type" IS NOT NULL AND "payment_type" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "payment_type" IS NOT NULL AND "payment_type" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'fare_amount' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "fare_amount" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("fare_amount" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "fare_amount" IS NOT NULL AND NOT isnan(CAST(CAST("fare_amount" AS VARCHAR) AS DOUBLE)) AND "fare_amount" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "fare_amount" IS NOT NULL AND NOT isnan(CAST(CAST("fare_amount" AS VARCHAR) AS DOUBLE)) AND "fare_amount" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'extra' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "extra" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("extra" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "extra" IS NOT NULL AND NOT isnan(CAST(CAST("extra" AS VARCHAR) AS DOUBLE)) AND "extra" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "extra" IS NOT NULL AND NOT isnan(CAST(CAST("extra" AS VARCHAR) AS DOUBLE)) AND "extra" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'mta_tax' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "mta_tax" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("mta_tax" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "mta_tax" IS NOT NULL AND NOT isnan(CAST(CAST("mta_tax" AS VARCHAR) AS DOUBLE)) AND "mta_tax" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "mta_tax" IS NOT NULL AND NOT isnan(CAST(CAST("mta_tax" AS VARCHAR) AS DOUBLE)) AND "mta_tax" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'tip_amount' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "tip_amount" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("tip_amount" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "tip_amount" IS NOT NULL AND NOT isnan(CAST(CAST("tip_amount" AS VARCHAR) AS DOUBLE)) AND "tip_amount" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "tip_amount" IS NOT NULL AND NOT isnan(CAST(CAST("tip_amount" AS VARCHAR) AS DOUBLE)) AND "tip_amount" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'tolls_amount' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "tolls_amount" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("tolls_amount" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "tolls_amount" IS NOT NULL AND NOT isnan(CAST(CAST("tolls_amount" AS VARCHAR) AS DOUBLE)) AND "tolls_amount" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "tolls_amount" IS NOT NULL AND NOT isnan(CAST(CAST("tolls_amount" AS VARCHAR) AS DOUBLE)) AND "tolls_amount" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'improvement_surcharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "improvement_surcharge" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("improvement_surcharge" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "improvement_surcharge" IS NOT NULL AND NOT isnan(CAST(CAST("improvement_surcharge" AS VARCHAR) AS DOUBLE)) AND "improvement_surcharge" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "improvement_surcharge" IS NOT NULL AND NOT isnan(CAST(CAST("improvement_surcharge" AS VARCHAR) AS DOUBLE)) AND "improvement_surcharge" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'total_amount' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "total_amount" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("total_amount" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "total_amount" IS NOT NULL AND NOT isnan(CAST(CAST("total_amount" AS VARCHAR) AS DOUBLE)) AND "total_amount" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "total_amount" IS NOT NULL AND NOT isnan(CAST(CAST("total_amount" AS VARCHAR) AS DOUBLE)) AND "total_amount" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'yellow_trips_legacy' AS table_name, 'congestion_surcharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "congestion_surcharge" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("congestion_surcharge" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "congestion_surcharge" IS NOT NULL AND NOT isnan(CAST(CAST("congestion_surcharge" AS VARCHAR) AS DOUBLE)) AND "congestion_surcharge" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "congestion_surcharge" IS NOT NULL AND NOT isnan(CAST(CAST("congestion_surcharge" AS VARCHAR) AS DOUBLE)) AND "congestion_surcharge" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM yellow_trips_legacy
UNION ALL
SELECT 'green_trips' AS table_name, 'VendorID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "VendorID" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "VendorID" IS NOT NULL AND "VendorID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "VendorID" IS NOT NULL AND "VendorID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'lpep_pickup_datetime' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "lpep_pickup_datetime" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'lpep_dropoff_datetime' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "lpep_dropoff_datetime" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'store_and_fwd_flag' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "store_and_fwd_flag" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(COUNT(*) FILTER (WHERE regexp_full_match("store_and_fwd_flag", '\s*')) AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'RatecodeID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "RatecodeID" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("RatecodeID" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "RatecodeID" IS NOT NULL AND NOT isnan(CAST(CAST("RatecodeID" AS VARCHAR) AS DOUBLE)) AND "RatecodeID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "RatecodeID" IS NOT NULL AND NOT isnan(CAST(CAST("RatecodeID" AS VARCHAR) AS DOUBLE)) AND "RatecodeID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'PULocationID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "PULocationID" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "PULocationID" IS NOT NULL AND "PULocationID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "PULocationID" IS NOT NULL AND "PULocationID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'DOLocationID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "DOLocationID" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "DOLocationID" IS NOT NULL AND "DOLocationID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "DOLocationID" IS NOT NULL AND "DOLocationID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'passenger_count' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "passenger_count" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("passenger_count" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "passenger_count" IS NOT NULL AND NOT isnan(CAST(CAST("passenger_count" AS VARCHAR) AS DOUBLE)) AND "passenger_count" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "passenger_count" IS NOT NULL AND NOT isnan(CAST(CAST("passenger_count" AS VARCHAR) AS DOUBLE)) AND "passenger_count" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'trip_distance' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "trip_distance" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("trip_distance" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "trip_distance" IS NOT NULL AND NOT isnan(CAST(CAST("trip_distance" AS VARCHAR) AS DOUBLE)) AND "trip_distance" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "trip_distance" IS NOT NULL AND NOT isnan(CAST(CAST("trip_distance" AS VARCHAR) AS DOUBLE)) AND "trip_distance" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'fare_amount' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "fare_amount" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("fare_amount" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "fare_amount" IS NOT NULL AND NOT isnan(CAST(CAST("fare_amount" AS VARCHAR) AS DOUBLE)) AND "fare_amount" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "fare_amount" IS NOT NULL AND NOT isnan(CAST(CAST("fare_amount" AS VARCHAR) AS DOUBLE)) AND "fare_amount" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'extra' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "extra" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("extra" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "extra" IS NOT NULL AND NOT isnan(CAST(CAST("extra" AS VARCHAR) AS DOUBLE)) AND "extra" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "extra" IS NOT NULL AND NOT isnan(CAST(CAST("extra" AS VARCHAR) AS DOUBLE)) AND "extra" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'mta_tax' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "mta_tax" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("mta_tax" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "mta_tax" IS NOT NULL AND NOT isnan(CAST(CAST("mta_tax" AS VARCHAR) AS DOUBLE)) AND "mta_tax" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "mta_tax" IS NOT NULL AND NOT isnan(CAST(CAST("mta_tax" AS VARCHAR) AS DOUBLE)) AND "mta_tax" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'tip_amount' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "tip_amount" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("tip_amount" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "tip_amount" IS NOT NULL AND NOT isnan(CAST(CAST("tip_amount" AS VARCHAR) AS DOUBLE)) AND "tip_amount" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "tip_amount" IS NOT NULL AND NOT isnan(CAST(CAST("tip_amount" AS VARCHAR) AS DOUBLE)) AND "tip_amount" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'tolls_amount' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "tolls_amount" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("tolls_amount" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "tolls_amount" IS NOT NULL AND NOT isnan(CAST(CAST("tolls_amount" AS VARCHAR) AS DOUBLE)) AND "tolls_amount" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "tolls_amount" IS NOT NULL AND NOT isnan(CAST(CAST("tolls_amount" AS VARCHAR) AS DOUBLE)) AND "tolls_amount" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'ehail_fee' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "ehail_fee" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("ehail_fee" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "ehail_fee" IS NOT NULL AND NOT isnan(CAST(CAST("ehail_fee" AS VARCHAR) AS DOUBLE)) AND "ehail_fee" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "ehail_fee" IS NOT NULL AND NOT isnan(CAST(CAST("ehail_fee" AS VARCHAR) AS DOUBLE)) AND "ehail_fee" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'improvement_surcharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "improvement_surcharge" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("improvement_surcharge" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "improvement_surcharge" IS NOT NULL AND NOT isnan(CAST(CAST("improvement_surcharge" AS VARCHAR) AS DOUBLE)) AND "improvement_surcharge" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "improvement_surcharge" IS NOT NULL AND NOT isnan(CAST(CAST("improvement_surcharge" AS VARCHAR) AS DOUBLE)) AND "improvement_surcharge" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'total_amount' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "total_amount" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("total_amount" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "total_amount" IS NOT NULL AND NOT isnan(CAST(CAST("total_amount" AS VARCHAR) AS DOUBLE)) AND "total_amount" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "total_amount" IS NOT NULL AND NOT isnan(CAST(CAST("total_amount" AS VARCHAR) AS DOUBLE)) AND "total_amount" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'payment_type' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "payment_type" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("payment_type" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "payment_type" IS NOT NULL AND NOT isnan(CAST(CAST("payment_type" AS VARCHAR) AS DOUBLE)) AND "payment_type" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "payment_type" IS NOT NULL AND NOT isnan(CAST(CAST("payment_type" AS VARCHAR) AS DOUBLE)) AND "payment_type" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'trip_type' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "trip_type" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("trip_type" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "trip_type" IS NOT NULL AND NOT isnan(CAST(CAST("trip_type" AS VARCHAR) AS DOUBLE)) AND "trip_type" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "trip_type" IS NOT NULL AND NOT isnan(CAST(CAST("trip_type" AS VARCHAR) AS DOUBLE)) AND "trip_type" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'green_trips' AS table_name, 'congestion_surcharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "congestion_surcharge" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("congestion_surcharge" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "congestion_surcharge" IS NOT NULL AND NOT isnan(CAST(CAST("congestion_surcharge" AS VARCHAR) AS DOUBLE)) AND "congestion_surcharge" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "congestion_surcharge" IS NOT NULL AND NOT isnan(CAST(CAST("congestion_surcharge" AS VARCHAR) AS DOUBLE)) AND "congestion_surcharge" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM green_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'hvfhs_license_num' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "hvfhs_license_num" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(COUNT(*) FILTER (WHERE regexp_full_match("hvfhs_license_num", '\s*')) AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'dispatching_base_num' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "dispatching_base_num" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(COUNT(*) FILTER (WHERE regexp_full_match("dispatching_base_num", '\s*')) AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'originating_base_num' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "originating_base_num" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(COUNT(*) FILTER (WHERE regexp_full_match("originating_base_num", '\s*')) AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'request_datetime' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "request_datetime" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'on_scene_datetime' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "on_scene_datetime" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'pickup_datetime' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "pickup_datetime" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'dropoff_datetime' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "dropoff_datetime" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'PULocationID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "PULocationID" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "PULocationID" IS NOT NULL AND "PULocationID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "PULocationID" IS NOT NULL AND "PULocationID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'DOLocationID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "DOLocationID" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "DOLocationID" IS NOT NULL AND "DOLocationID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "DOLocationID" IS NOT NULL AND "DOLocationID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'trip_miles' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "trip_miles" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("trip_miles" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "trip_miles" IS NOT NULL AND NOT isnan(CAST(CAST("trip_miles" AS VARCHAR) AS DOUBLE)) AND "trip_miles" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "trip_miles" IS NOT NULL AND NOT isnan(CAST(CAST("trip_miles" AS VARCHAR) AS DOUBLE)) AND "trip_miles" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'trip_time' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "trip_time" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "trip_time" IS NOT NULL AND "trip_time" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "trip_time" IS NOT NULL AND "trip_time" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'base_passenger_fare' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "base_passenger_fare" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("base_passenger_fare" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "base_passenger_fare" IS NOT NULL AND NOT isnan(CAST(CAST("base_passenger_fare" AS VARCHAR) AS DOUBLE)) AND "base_passenger_fare" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "base_passenger_fare" IS NOT NULL AND NOT isnan(CAST(CAST("base_passenger_fare" AS VARCHAR) AS DOUBLE)) AND "base_passenger_fare" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'tolls' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "tolls" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("tolls" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "tolls" IS NOT NULL AND NOT isnan(CAST(CAST("tolls" AS VARCHAR) AS DOUBLE)) AND "tolls" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "tolls" IS NOT NULL AND NOT isnan(CAST(CAST("tolls" AS VARCHAR) AS DOUBLE)) AND "tolls" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'bcf' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "bcf" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("bcf" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "bcf" IS NOT NULL AND NOT isnan(CAST(CAST("bcf" AS VARCHAR) AS DOUBLE)) AND "bcf" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "bcf" IS NOT NULL AND NOT isnan(CAST(CAST("bcf" AS VARCHAR) AS DOUBLE)) AND "bcf" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'sales_tax' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "sales_tax" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("sales_tax" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "sales_tax" IS NOT NULL AND NOT isnan(CAST(CAST("sales_tax" AS VARCHAR) AS DOUBLE)) AND "sales_tax" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "sales_tax" IS NOT NULL AND NOT isnan(CAST(CAST("sales_tax" AS VARCHAR) AS DOUBLE)) AND "sales_tax" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'congestion_surcharge' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "congestion_surcharge" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("congestion_surcharge" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "congestion_surcharge" IS NOT NULL AND NOT isnan(CAST(CAST("congestion_surcharge" AS VARCHAR) AS DOUBLE)) AND "congestion_surcharge" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "congestion_surcharge" IS NOT NULL AND NOT isnan(CAST(CAST("congestion_surcharge" AS VARCHAR) AS DOUBLE)) AND "congestion_surcharge" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'airport_fee' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "airport_fee" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("airport_fee" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "airport_fee" IS NOT NULL AND NOT isnan(CAST(CAST("airport_fee" AS VARCHAR) AS DOUBLE)) AND "airport_fee" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "airport_fee" IS NOT NULL AND NOT isnan(CAST(CAST("airport_fee" AS VARCHAR) AS DOUBLE)) AND "airport_fee" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'tips' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "tips" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("tips" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "tips" IS NOT NULL AND NOT isnan(CAST(CAST("tips" AS VARCHAR) AS DOUBLE)) AND "tips" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "tips" IS NOT NULL AND NOT isnan(CAST(CAST("tips" AS VARCHAR) AS DOUBLE)) AND "tips" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'driver_pay' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "driver_pay" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("driver_pay" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "driver_pay" IS NOT NULL AND NOT isnan(CAST(CAST("driver_pay" AS VARCHAR) AS DOUBLE)) AND "driver_pay" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "driver_pay" IS NOT NULL AND NOT isnan(CAST(CAST("driver_pay" AS VARCHAR) AS DOUBLE)) AND "driver_pay" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'shared_request_flag' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "shared_request_flag" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(COUNT(*) FILTER (WHERE regexp_full_match("shared_request_flag", '\s*')) AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'shared_match_flag' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "shared_match_flag" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(COUNT(*) FILTER (WHERE regexp_full_match("shared_match_flag", '\s*')) AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'access_a_ride_flag' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "access_a_ride_flag" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(COUNT(*) FILTER (WHERE regexp_full_match("access_a_ride_flag", '\s*')) AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'wav_request_flag' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "wav_request_flag" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(COUNT(*) FILTER (WHERE regexp_full_match("wav_request_flag", '\s*')) AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'hvfhs_trips' AS table_name, 'wav_match_flag' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "wav_match_flag" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(COUNT(*) FILTER (WHERE regexp_full_match("wav_match_flag", '\s*')) AS BIGINT) AS blanks FROM hvfhs_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 'dispatching_base_num' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "dispatching_base_num" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(COUNT(*) FILTER (WHERE regexp_full_match("dispatching_base_num", '\s*')) AS BIGINT) AS blanks FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 'pickup_datetime' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "pickup_datetime" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 'dropOff_datetime' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "dropOff_datetime" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 'PUlocationID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "PUlocationID" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("PUlocationID" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "PUlocationID" IS NOT NULL AND NOT isnan(CAST(CAST("PUlocationID" AS VARCHAR) AS DOUBLE)) AND "PUlocationID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "PUlocationID" IS NOT NULL AND NOT isnan(CAST(CAST("PUlocationID" AS VARCHAR) AS DOUBLE)) AND "PUlocationID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 'DOlocationID' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "DOlocationID" IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(CAST(CAST("DOlocationID" AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans, CAST(COUNT(*) FILTER (WHERE "DOlocationID" IS NOT NULL AND NOT isnan(CAST(CAST("DOlocationID" AS VARCHAR) AS DOUBLE)) AND "DOlocationID" = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE "DOlocationID" IS NOT NULL AND NOT isnan(CAST(CAST("DOlocationID" AS VARCHAR) AS DOUBLE)) AND "DOlocationID" < 0) AS BIGINT) AS negatives, CAST(0 AS BIGINT) AS blanks FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 'SR_Flag' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "SR_Flag" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(COUNT(*) FILTER (WHERE regexp_full_match("SR_Flag", '\s*')) AS BIGINT) AS blanks FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 'Affiliated_base_number' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE "Affiliated_base_number" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS zeros, CAST(0 AS BIGINT) AS negatives, CAST(COUNT(*) FILTER (WHERE regexp_full_match("Affiliated_base_number", '\s*')) AS BIGINT) AS blanks FROM fhv_trips
