-- The most trips under way at any pickup time of a day, counted trip by trip.
WITH raw AS (
    SELECT 'y' AS flag, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, fare_amount AS fare FROM yellow_trips
    UNION ALL SELECT 'g', lpep_pickup_datetime, lpep_dropoff_datetime, fare_amount FROM green_trips
    UNION ALL SELECT 'other', pickup_datetime, dropoff_datetime, base_passenger_fare FROM hvfhs_trips
), trips AS (
    SELECT * FROM raw WHERE dropoff > pickup AND COALESCE(CASE WHEN isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare END, 0) >= 0
), moments AS (
    SELECT m.flag, m.pickup, COUNT(*) AS under_way
    FROM (SELECT DISTINCT flag, pickup FROM trips) m JOIN trips t ON t.flag = m.flag AND t.pickup <= m.pickup AND t.dropoff > m.pickup
    GROUP BY ALL
), peaks AS (
    SELECT flag, CAST(pickup AS DATE) AS pickup_date, under_way, pickup FROM moments
    QUALIFY row_number() OVER (PARTITION BY flag, CAST(pickup AS DATE) ORDER BY under_way DESC, pickup) = 1
)
SELECT p.flag, p.pickup_date, s.started, p.under_way AS peak_trips, p.pickup AS peak_at
FROM peaks p JOIN (SELECT flag, CAST(pickup AS DATE) AS pickup_date, COUNT(*) AS started FROM trips GROUP BY ALL) s USING (flag, pickup_date)
