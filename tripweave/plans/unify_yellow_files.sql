-- Both yellow file layouts as one raw table in the current layout.
SELECT * FROM (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
           store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee
    FROM yellow_trips
    UNION ALL
    SELECT CAST(VendorID AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE),
           trip_distance, CAST(RateCodeID AS DOUBLE), store_and_fwd_flag, CAST(PULocationID AS INTEGER),
           CAST(DOLocationID AS INTEGER), payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge, CAST(NULL AS DOUBLE)
    FROM yellow_trips_legacy
) raw
