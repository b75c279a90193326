-- Each service's share of all recorded trips per month.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup
    FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup
    FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup
    FROM hvfhs_trips WHERE pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'fhv' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup
    FROM fhv_trips WHERE pickup_datetime IS NOT NULL
), c AS (
    SELECT flag, CAST(year(pickup) AS INTEGER) AS year, CAST(month(pickup) AS INTEGER) AS month, COUNT(*) AS trips FROM t GROUP BY ALL
)
SELECT flag, year, month, trips, CAST(trips AS DOUBLE) / SUM(trips) OVER (PARTITION BY year, month) AS share FROM c
