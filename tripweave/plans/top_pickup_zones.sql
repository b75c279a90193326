-- The ten busiest pickup zones per service and year, ties to the smaller zone.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID
    FROM yellow_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND lpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup, CAST(PULocationID AS INTEGER) AS PULocationID
    FROM hvfhs_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0 AND pickup_datetime IS NOT NULL
), c AS (
    SELECT flag, CAST(year(pickup) AS INTEGER) AS year, PULocationID, COUNT(*) AS trips FROM t GROUP BY ALL
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY flag, year ORDER BY trips DESC, PULocationID ASC) AS INTEGER) AS rank FROM c
)
SELECT flag, year, rank, PULocationID, trips FROM r WHERE rank <= 10
