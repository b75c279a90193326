-- Weighted mean trips of the same weekday-hour over all weeks, each weighing 0.8 times the next, for each hour of the week after the data ends.
WITH kept AS (
    SELECT * FROM (SELECT 'y' AS flag, tpep_pickup_datetime AS pickup, PULocationID AS pu, DOLocationID AS dz, fare_amount AS fare FROM yellow_trips
    UNION ALL SELECT 'g', lpep_pickup_datetime, PULocationID, DOLocationID, fare_amount FROM green_trips
    UNION ALL SELECT 'other', pickup_datetime, PULocationID, DOLocationID, base_passenger_fare FROM hvfhs_trips)
    WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare END, 0) >= 0 AND pickup IS NOT NULL
), busy AS (
    SELECT date_trunc('month', pickup) AS month FROM kept GROUP BY 1 QUALIFY COUNT(*) >= 0.1 * MAX(COUNT(*)) OVER ()
), t AS (
    SELECT * FROM kept WHERE date_trunc('month', pickup) BETWEEN (SELECT MIN(month) FROM busy) AND (SELECT MAX(month) FROM busy)
), e AS (
    SELECT date_trunc('hour', MAX(pickup)) + INTERVAL 1 HOUR AS end_hour, MIN(pickup) AS first_pickup FROM t
), w AS (
    SELECT SUM(pow(0.8, age)) AS weights FROM e, range(0, CAST(ceil(epoch(e.end_hour - e.first_pickup) / 604800.0) AS BIGINT)) r(age)
), means AS (
    SELECT flag, CAST(pu AS INTEGER) AS PULocationID, dayofweek(pickup) * 24 + hour(pickup) AS slot,
        SUM(pow(0.8, ceil(epoch(e.end_hour - pickup) / 604800.0) - 1)) AS weighted
    FROM t, e GROUP BY ALL
), horizon AS (
    SELECT CAST(e.end_hour + to_hours(h) AS TIMESTAMP) AS hour_start FROM e, range(0, 168) r(h)
)
SELECT z.flag, z.PULocationID, h.hour_start, COALESCE(m.weighted, 0) / w.weights AS forecast_trips
FROM (SELECT DISTINCT flag, PULocationID FROM means) z CROSS JOIN horizon h CROSS JOIN w
LEFT JOIN means m ON m.flag = z.flag AND m.PULocationID IS NOT DISTINCT FROM z.PULocationID AND m.slot = dayofweek(h.hour_start) * 24 + hour(h.hour_start)
