-- Daily trips per service over 2019-2023 with zero days and a trailing seven-day mean.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup
    FROM yellow_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND lpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'other' AS flag, CAST(pickup_datetime AS TIMESTAMP) AS pickup
    FROM hvfhs_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0 AND pickup_datetime IS NOT NULL
), d AS (
    SELECT flag, CAST(pickup AS DATE) AS pickup_date, COUNT(*) AS trips FROM t
    WHERE CAST(pickup AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2023-12-31' GROUP BY ALL
), cal AS (
    SELECT f.flag, CAST(g.generate_series AS DATE) AS pickup_date
    FROM (VALUES ('y'), ('g'), ('other')) f(flag),
         generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY) g
), j AS (
    SELECT cal.flag, cal.pickup_date, COALESCE(d.trips, 0) AS trips
    FROM cal LEFT JOIN d ON cal.flag = d.flag AND cal.pickup_date = d.pickup_date
)
SELECT flag, pickup_date, CAST(trips AS BIGINT) AS trips,
       AVG(trips) OVER (PARTITION BY flag ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM j
