-- Chunks of 100,000 trips of each service in replay order.
WITH placed AS (
    SELECT 'y' AS flag, tpep_pickup_datetime AS pickup, fare_amount AS fare,
           row_number() OVER (ORDER BY tpep_pickup_datetime NULLS LAST, VendorID NULLS LAST, tpep_dropoff_datetime NULLS LAST, passenger_count NULLS LAST, trip_distance NULLS LAST, RatecodeID NULLS LAST, store_and_fwd_flag NULLS LAST, PULocationID NULLS LAST, DOLocationID NULLS LAST, payment_type NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST, tolls_amount NULLS LAST, improvement_surcharge NULLS LAST, total_amount NULLS LAST, congestion_surcharge NULLS LAST, airport_fee NULLS LAST) AS place
    FROM yellow_trips
    UNION ALL
    SELECT 'g' AS flag, lpep_pickup_datetime AS pickup, fare_amount AS fare,
           row_number() OVER (ORDER BY lpep_pickup_datetime NULLS LAST, VendorID NULLS LAST, lpep_dropoff_datetime NULLS LAST, store_and_fwd_flag NULLS LAST, RatecodeID NULLS LAST, PULocationID NULLS LAST, DOLocationID NULLS LAST, passenger_count NULLS LAST, trip_distance NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST, tolls_amount NULLS LAST, ehail_fee NULLS LAST, improvement_surcharge NULLS LAST, total_amount NULLS LAST, payment_type NULLS LAST, trip_type NULLS LAST, congestion_surcharge NULLS LAST) AS place
    FROM green_trips
)
SELECT flag, (place - 1) // 100000 AS chunk, COUNT(*) AS rows, arg_min_null(pickup, place) AS first_pickup, arg_max_null(pickup, place) AS last_pickup,
       SUM(COALESCE(CASE WHEN isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare END, 0)) AS fare_sum
FROM placed GROUP BY ALL
