-- Rider wait from request to pickup per high-volume licensee and month.
SELECT hvfhs_license_num, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       COUNT(*) AS trips, CAST(SUM(date_sub('second', request_datetime, pickup_datetime)) AS DOUBLE) / COUNT(*) AS mean_wait_seconds,
       CAST(MAX(date_sub('second', request_datetime, pickup_datetime)) AS BIGINT) AS max_wait_seconds,
       COUNT(on_scene_datetime) AS on_scene_known
FROM hvfhs_trips
WHERE request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL AND pickup_datetime >= request_datetime
GROUP BY ALL
