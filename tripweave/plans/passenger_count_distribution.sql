-- Trips per recorded passenger count per taxi service and year.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(passenger_count AS DOUBLE) AS passenger_count
    FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(passenger_count AS DOUBLE) AS passenger_count
    FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL
), c AS (
    SELECT flag, CAST(year(pickup) AS INTEGER) AS year,
           CASE WHEN (passenger_count IS NOT NULL AND NOT isnan(CAST(CAST(passenger_count AS VARCHAR) AS DOUBLE))) THEN CAST(trunc(passenger_count) AS INTEGER) END AS passengers, COUNT(*) AS trips
    FROM t GROUP BY ALL
)
SELECT flag, year, passengers, trips, CAST(trips AS DOUBLE) / SUM(trips) OVER (PARTITION BY flag, year) AS share FROM c
