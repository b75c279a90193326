-- Raw yellow trips at positions 1001..1500 ordered by pickup, then every other column, ascending with nulls last.
SELECT *
FROM yellow_trips
ORDER BY tpep_pickup_datetime ASC NULLS LAST, VendorID ASC NULLS LAST, tpep_dropoff_datetime ASC NULLS LAST,
         passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, RatecodeID ASC NULLS LAST,
         store_and_fwd_flag ASC NULLS LAST, PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST,
         payment_type ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
         tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST,
         total_amount ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, airport_fee ASC NULLS LAST
LIMIT 500 OFFSET 1000
