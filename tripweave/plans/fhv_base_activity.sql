-- Trips per plain for-hire dispatching base and month.
SELECT upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')) AS base, CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE (PUlocationID IS NOT NULL AND NOT isnan(CAST(CAST(PUlocationID AS VARCHAR) AS DOUBLE)))) AS with_pickup_zone
FROM fhv_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
