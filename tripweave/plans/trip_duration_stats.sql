-- Trip duration statistics per service and pickup month.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff
    FROM yellow_trips
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff
    FROM green_trips
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup, CAST(dropoff_datetime AS TIMESTAMP) AS dropoff
    FROM hvfhs_trips
    UNION ALL
    SELECT 'fhv' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup, CAST(dropOff_datetime AS TIMESTAMP) AS dropoff
    FROM fhv_trips
), d AS (
    SELECT flag, CAST(year(pickup) AS INTEGER) AS year, CAST(month(pickup) AS INTEGER) AS month,
           date_sub('second', pickup, dropoff) AS s
    FROM t WHERE pickup IS NOT NULL AND dropoff IS NOT NULL
)
SELECT flag, year, month, COUNT(*) AS trips, CAST(MIN(s) AS BIGINT) AS min_seconds, CAST(MAX(s) AS BIGINT) AS max_seconds,
       CAST(SUM(s) AS DOUBLE) / COUNT(*) AS mean_seconds, COUNT(*) FILTER (WHERE s < 0) AS negative
FROM d GROUP BY ALL
