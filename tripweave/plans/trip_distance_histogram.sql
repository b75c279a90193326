-- Trips per whole kilometre of distance per service.
WITH t AS (
    SELECT 'y' AS flag, CAST(trip_distance AS DOUBLE) AS distance
    FROM yellow_trips
    UNION ALL
    SELECT 'g' AS flag, CAST(trip_distance AS DOUBLE) AS distance
    FROM green_trips
    UNION ALL
    SELECT 'other' AS flag, CAST(trip_miles AS DOUBLE) AS distance
    FROM hvfhs_trips
), k AS (SELECT flag, distance * 1.60934 AS km FROM t WHERE (distance IS NOT NULL AND NOT isnan(CAST(CAST(distance AS VARCHAR) AS DOUBLE))))
SELECT flag, CAST(CASE WHEN km < 0 THEN -1 WHEN km >= 50 THEN 50 ELSE floor(km) END AS INTEGER) AS bucket_km, COUNT(*) AS trips
FROM k GROUP BY ALL
