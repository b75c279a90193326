-- Driver pay per hour of recorded trip time per licensee and month.
WITH c AS (
    SELECT hvfhs_license_num, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
           COUNT(*) AS trips, CAST(SUM(CAST(driver_pay AS DECIMAL(18,2))) AS DOUBLE) AS pay_sum, SUM(trip_time) / 3600.0 AS hours
    FROM hvfhs_trips WHERE pickup_datetime IS NOT NULL AND trip_time > 0 AND (driver_pay IS NOT NULL AND NOT isnan(CAST(CAST(driver_pay AS VARCHAR) AS DOUBLE))) GROUP BY ALL
)
SELECT hvfhs_license_num, year, month, trips, pay_sum, CAST(hours AS DOUBLE) AS hours, pay_sum / hours AS pay_per_hour FROM c
