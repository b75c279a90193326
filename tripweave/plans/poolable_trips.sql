-- Trips that could share a ride: sorted by pickup, each run of trips no more than five minutes apart pairs up its neighbours.
WITH trips AS (
    SELECT 'y' AS flag, PULocationID, DOLocationID, tpep_pickup_datetime AS pickup, fare_amount AS fare FROM (SELECT DISTINCT * FROM yellow_trips)
    UNION ALL SELECT 'g', PULocationID, DOLocationID, lpep_pickup_datetime, fare_amount FROM (SELECT DISTINCT * FROM green_trips)
    UNION ALL SELECT 'other', PULocationID, DOLocationID, pickup_datetime, base_passenger_fare FROM (SELECT DISTINCT * FROM hvfhs_trips)
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY flag, PULocationID, DOLocationID ORDER BY pickup) AS place,
           pickup - lag(pickup) OVER (PARTITION BY flag, PULocationID, DOLocationID ORDER BY pickup) <= INTERVAL 5 MINUTE AS follows
    FROM trips
    WHERE pickup IS NOT NULL AND COALESCE(CASE WHEN isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare END, 0) >= 0
), placed AS (
    SELECT *, place - max(CASE WHEN follows THEN 0 ELSE place END) OVER (PARTITION BY flag, PULocationID, DOLocationID ORDER BY place) AS place_in_run
    FROM kept
)
-- Every second trip of a run closes a pair.
SELECT flag, CAST(PULocationID AS INTEGER) AS PULocationID, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE place_in_run % 2 = 1 AND PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)) AS pooled_pairs,
       COUNT(*) FILTER (WHERE place_in_run % 2 = 1 AND PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)) / COUNT(*) AS saved_share
FROM placed GROUP BY ALL
