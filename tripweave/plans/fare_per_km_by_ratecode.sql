-- Fare per kilometre for each taxi rate code and year.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(RatecodeID AS DOUBLE) AS RatecodeID, CAST(fare_amount AS DOUBLE) AS fare, CAST(trip_distance AS DOUBLE) AS distance
    FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(RatecodeID AS DOUBLE) AS RatecodeID, CAST(fare_amount AS DOUBLE) AS fare, CAST(trip_distance AS DOUBLE) AS distance
    FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL
)
SELECT flag, CASE WHEN NOT (RatecodeID IS NOT NULL AND NOT isnan(CAST(CAST(RatecodeID AS VARCHAR) AS DOUBLE))) THEN 'Not defined' ELSE CASE CAST(trunc(RatecodeID) AS INTEGER) WHEN 0 THEN 'Not defined' WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' ELSE CAST(CAST(trunc(RatecodeID) AS INTEGER) AS VARCHAR) END END AS rate, CAST(year(pickup) AS INTEGER) AS year, COUNT(*) AS trips,
       CAST(SUM(CAST(fare AS DECIMAL(18,2))) AS DOUBLE) / SUM(distance * 1.60934) AS fare_per_km
FROM t WHERE (fare IS NOT NULL AND NOT isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE))) AND fare > 0 AND (distance IS NOT NULL AND NOT isnan(CAST(CAST(distance AS VARCHAR) AS DOUBLE))) AND distance > 0
GROUP BY ALL
