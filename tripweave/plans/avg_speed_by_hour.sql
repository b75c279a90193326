-- Average speed in km/h per service and pickup hour: total km over total hours.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff, CAST(trip_distance AS DOUBLE) AS distance
    FROM yellow_trips
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff, CAST(trip_distance AS DOUBLE) AS distance
    FROM green_trips
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup, CAST(dropoff_datetime AS TIMESTAMP) AS dropoff, CAST(trip_miles AS DOUBLE) AS distance
    FROM hvfhs_trips
)
SELECT flag, CAST(hour(pickup) AS INTEGER) AS hour, COUNT(*) AS trips,
       SUM(distance * 1.60934) / (SUM(date_sub('second', pickup, dropoff)) / 3600.0) AS avg_kmh
FROM t
WHERE pickup IS NOT NULL AND dropoff IS NOT NULL AND dropoff > pickup AND (distance IS NOT NULL AND NOT isnan(CAST(CAST(distance AS VARCHAR) AS DOUBLE))) AND distance > 0
GROUP BY ALL
