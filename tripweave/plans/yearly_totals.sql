-- Ten measures per service and pickup year, summed exactly and rounded half to even.
WITH t AS (
    SELECT 'y' AS flag, COALESCE(year(tpep_pickup_datetime), 0) AS year, COALESCE(PULocationID, 0) AS PULocationID,
           round_even(COALESCE(CASE WHEN isnan(CAST(CAST(trip_distance AS VARCHAR) AS DOUBLE)) THEN 0 ELSE trip_distance END, 0) * 1.60934 * 100, 0) / 100 AS trip_distance,
           COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) AS fare_amount,
           COALESCE(CASE WHEN isnan(CAST(CAST(extra AS VARCHAR) AS DOUBLE)) THEN 0 ELSE extra END, 0) AS extra,
           COALESCE(CASE WHEN isnan(CAST(CAST(mta_tax AS VARCHAR) AS DOUBLE)) THEN 0 ELSE mta_tax END, 0) AS mta_tax,
           COALESCE(CASE WHEN isnan(CAST(CAST(tip_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE tip_amount END, 0) AS tip_amount,
           COALESCE(CASE WHEN isnan(CAST(CAST(tolls_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE tolls_amount END, 0) AS tolls_amount,
           COALESCE(CASE WHEN isnan(CAST(CAST(improvement_surcharge AS VARCHAR) AS DOUBLE)) THEN 0 ELSE improvement_surcharge END, 0) AS improvement_surcharge,
           COALESCE(CASE WHEN isnan(CAST(CAST(total_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE total_amount END, 0) AS total_amount,
           COALESCE(CASE WHEN isnan(CAST(CAST(congestion_surcharge AS VARCHAR) AS DOUBLE)) THEN 0 ELSE congestion_surcharge END, 0) AS congestion_surcharge,
           COALESCE(CASE WHEN isnan(CAST(CAST(airport_fee AS VARCHAR) AS DOUBLE)) THEN 0 ELSE airport_fee END, 0) AS airport_fee
    FROM yellow_trips
    WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0
    UNION ALL
    SELECT 'g' AS flag, COALESCE(year(lpep_pickup_datetime), 0) AS year, COALESCE(PULocationID, 0) AS PULocationID,
           round_even(COALESCE(CASE WHEN isnan(CAST(CAST(trip_distance AS VARCHAR) AS DOUBLE)) THEN 0 ELSE trip_distance END, 0) * 1.60934 * 100, 0) / 100 AS trip_distance,
           COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) AS fare_amount,
           COALESCE(CASE WHEN isnan(CAST(CAST(extra AS VARCHAR) AS DOUBLE)) THEN 0 ELSE extra END, 0) AS extra,
           COALESCE(CASE WHEN isnan(CAST(CAST(mta_tax AS VARCHAR) AS DOUBLE)) THEN 0 ELSE mta_tax END, 0) AS mta_tax,
           COALESCE(CASE WHEN isnan(CAST(CAST(tip_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE tip_amount END, 0) AS tip_amount,
           COALESCE(CASE WHEN isnan(CAST(CAST(tolls_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE tolls_amount END, 0) AS tolls_amount,
           COALESCE(CASE WHEN isnan(CAST(CAST(improvement_surcharge AS VARCHAR) AS DOUBLE)) THEN 0 ELSE improvement_surcharge END, 0) AS improvement_surcharge,
           COALESCE(CASE WHEN isnan(CAST(CAST(total_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE total_amount END, 0) AS total_amount,
           COALESCE(CASE WHEN isnan(CAST(CAST(congestion_surcharge AS VARCHAR) AS DOUBLE)) THEN 0 ELSE congestion_surcharge END, 0) AS congestion_surcharge,
           0.0 AS airport_fee
    FROM green_trips
    WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0
    UNION ALL
    SELECT 'other' AS flag, COALESCE(year(pickup_datetime), 0) AS year, COALESCE(PULocationID, 0) AS PULocationID,
           round_even(COALESCE(CASE WHEN isnan(CAST(CAST(trip_miles AS VARCHAR) AS DOUBLE)) THEN 0 ELSE trip_miles END, 0) * 1.60934 * 100, 0) / 100 AS trip_distance,
           COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) AS fare_amount,
           COALESCE(CASE WHEN isnan(CAST(CAST(bcf AS VARCHAR) AS DOUBLE)) THEN 0 ELSE bcf END, 0) AS extra,
           COALESCE(CASE WHEN isnan(CAST(CAST(sales_tax AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sales_tax END, 0) AS mta_tax,
           COALESCE(CASE WHEN isnan(CAST(CAST(tips AS VARCHAR) AS DOUBLE)) THEN 0 ELSE tips END, 0) AS tip_amount,
           COALESCE(CASE WHEN isnan(CAST(CAST(tolls AS VARCHAR) AS DOUBLE)) THEN 0 ELSE tolls END, 0) AS tolls_amount,
           COALESCE(CASE WHEN isnan(CAST(CAST(driver_pay AS VARCHAR) AS DOUBLE)) THEN 0 ELSE driver_pay END, 0) AS improvement_surcharge,
           0.0 AS total_amount,
           COALESCE(CASE WHEN isnan(CAST(CAST(congestion_surcharge AS VARCHAR) AS DOUBLE)) THEN 0 ELSE congestion_surcharge END, 0) AS congestion_surcharge,
           COALESCE(CASE WHEN isnan(CAST(CAST(airport_fee AS VARCHAR) AS DOUBLE)) THEN 0 ELSE airport_fee END, 0) AS airport_fee
    FROM hvfhs_trips
    WHERE COALESCE(CASE WHEN isnan(CAST(CAST(base_passenger_fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE base_passenger_fare END, 0) >= 0
)
SELECT CAST(year AS INTEGER) AS year,
       round_even(CAST(SUM(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE), 0) AS trip_distance,
       round_even(CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS fare_amount,
       round_even(CAST(SUM(CAST(extra AS DECIMAL(18,2))) AS DOUBLE), 0) AS extra,
       round_even(CAST(SUM(CAST(mta_tax AS DECIMAL(18,2))) AS DOUBLE), 0) AS mta_tax,
       round_even(CAST(SUM(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS tip_amount,
       round_even(CAST(SUM(CAST(tolls_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS tolls_amount,
       round_even(CAST(SUM(CAST(improvement_surcharge AS DECIMAL(18,2))) AS DOUBLE), 0) AS improvement_surcharge,
       round_even(CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS total_amount,
       round_even(CAST(SUM(CAST(congestion_surcharge AS DECIMAL(18,2))) AS DOUBLE), 0) AS congestion_surcharge,
       round_even(CAST(SUM(CAST(airport_fee AS DECIMAL(18,2))) AS DOUBLE), 0) AS airport_fee,
       flag
FROM t
GROUP BY flag, year
