-- Trips whose duration, distance or speed cannot be real, per service, year and reason.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff, CAST(trip_distance AS DOUBLE) AS distance
    FROM yellow_trips
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff, CAST(trip_distance AS DOUBLE) AS distance
    FROM green_trips
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup, CAST(dropoff_datetime AS TIMESTAMP) AS dropoff, CAST(trip_miles AS DOUBLE) AS distance
    FROM hvfhs_trips
), d AS (
    SELECT flag, CAST(year(pickup) AS INTEGER) AS year, date_sub('second', pickup, dropoff) AS s,
           CASE WHEN (distance IS NOT NULL AND NOT isnan(CAST(CAST(distance AS VARCHAR) AS DOUBLE))) THEN distance * 1.60934 END AS km
    FROM t WHERE pickup IS NOT NULL AND dropoff IS NOT NULL
)
SELECT flag, year, r.reason, COUNT(*) AS trips
FROM d, (VALUES ('non_positive_duration'), ('over_24_hours'), ('over_500_km'), ('over_150_kmh')) r(reason)
WHERE (r.reason = 'non_positive_duration' AND s <= 0)
   OR (r.reason = 'over_24_hours' AND s > 86400)
   OR (r.reason = 'over_500_km' AND km > 500)
   OR (r.reason = 'over_150_kmh' AND s > 0 AND km / (s / 3600.0) > 150)
GROUP BY ALL
