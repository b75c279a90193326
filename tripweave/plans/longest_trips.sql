-- The 100 longest trips by recorded distance per service and year.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID, CAST(trip_distance AS DOUBLE) AS distance, CAST(fare_amount AS DOUBLE) AS fare
    FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID, CAST(trip_distance AS DOUBLE) AS distance, CAST(fare_amount AS DOUBLE) AS fare
    FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup, CAST(dropoff_datetime AS TIMESTAMP) AS dropoff, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID, CAST(trip_miles AS DOUBLE) AS distance, CAST(base_passenger_fare AS DOUBLE) AS fare
    FROM hvfhs_trips WHERE pickup_datetime IS NOT NULL
), r AS (
    SELECT flag, CAST(year(pickup) AS INTEGER) AS year,
           CAST(row_number() OVER (PARTITION BY flag, year(pickup) ORDER BY distance DESC, pickup ASC NULLS LAST,
                dropoff ASC NULLS LAST, PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST, fare ASC NULLS LAST) AS INTEGER) AS rank,
           pickup, dropoff, PULocationID, DOLocationID, distance AS distance_miles, fare
    FROM t WHERE (distance IS NOT NULL AND NOT isnan(CAST(CAST(distance AS VARCHAR) AS DOUBLE)))
)
SELECT * FROM r WHERE rank <= 100
