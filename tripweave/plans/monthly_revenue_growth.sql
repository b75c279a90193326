-- Monthly taxi revenue per service and its change from the previous calendar month.
WITH t AS (
    SELECT 'y' AS flag, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(total_amount AS DOUBLE) AS total_amount
    FROM yellow_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'g' AS flag, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup, CAST(total_amount AS DOUBLE) AS total_amount
    FROM green_trips WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare_amount END, 0) >= 0 AND lpep_pickup_datetime IS NOT NULL
), m AS (
    SELECT flag, CAST(year(pickup) AS INTEGER) AS year, CAST(month(pickup) AS INTEGER) AS month,
           CAST(SUM(CAST(COALESCE(CASE WHEN isnan(CAST(CAST(total_amount AS VARCHAR) AS DOUBLE)) THEN 0 ELSE total_amount END, 0) AS DECIMAL(18,2))) AS DOUBLE) AS revenue
    FROM t GROUP BY ALL
)
SELECT m.flag, m.year, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN (m.revenue - p.revenue) / p.revenue END AS growth
FROM m LEFT JOIN m p ON p.flag = m.flag AND p.year * 12 + p.month = m.year * 12 + m.month - 1
