-- Plain for-hire trips per recorded pickup zone and month.
SELECT CASE WHEN (PUlocationID IS NOT NULL AND NOT isnan(CAST(CAST(PUlocationID AS VARCHAR) AS DOUBLE))) THEN CAST(trunc(PUlocationID) AS INTEGER) END AS PULocationID,
       CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, COUNT(*) AS trips
FROM fhv_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
