-- Yellow fares without voided trips: the n-th reversal of a key cancels its n-th trip.
WITH rows AS (
    SELECT * FROM yellow_trips UNION ALL SELECT * FROM yellow_reversals
), keyed AS (
    SELECT VendorID, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, PULocationID, DOLocationID, CAST(trip_distance AS VARCHAR) AS distance,
           COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) AS fare FROM rows
), numbered AS (
    SELECT *, fare < 0 AS reversal,
           row_number() OVER (PARTITION BY VendorID, pickup, dropoff, PULocationID, DOLocationID, distance, fare) AS n FROM keyed
), matched AS (
    SELECT a.*, b.n IS NOT NULL AS matched FROM numbered a
    LEFT JOIN numbered b ON a.VendorID = b.VendorID AND a.pickup = b.pickup AND a.dropoff = b.dropoff AND a.PULocationID = b.PULocationID
         AND a.DOLocationID = b.DOLocationID AND a.distance = b.distance AND a.fare = -b.fare AND a.reversal <> b.reversal AND a.n = b.n
)
SELECT CAST(COALESCE(year(pickup), 0) AS INTEGER) AS year, CAST(COALESCE(month(pickup), 0) AS INTEGER) AS month,
       COUNT(*) FILTER (WHERE NOT reversal) AS trips, COUNT(*) FILTER (WHERE NOT reversal AND matched) AS voided,
       COUNT(*) FILTER (WHERE reversal AND NOT matched) AS unmatched,
       COALESCE(SUM(fare) FILTER (WHERE NOT reversal), 0) AS gross_fare, COALESCE(SUM(fare) FILTER (WHERE NOT reversal AND NOT matched), 0) AS net_fare
FROM matched GROUP BY ALL
