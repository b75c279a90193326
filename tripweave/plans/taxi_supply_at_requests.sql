-- App requests per year and zone, with the time since the latest taxi dropoff in the same zone.
WITH free AS (
    SELECT DISTINCT zone, free_at FROM (
        SELECT DOLocationID AS zone, tpep_dropoff_datetime AS free_at FROM yellow_trips
        UNION ALL SELECT DOLocationID, lpep_dropoff_datetime FROM green_trips
    ) WHERE free_at IS NOT NULL
), gaps AS (
    SELECT year(r.request_datetime) AS year, r.PULocationID, epoch(r.request_datetime) - epoch(free.free_at) AS gap
    FROM hvfhs_trips r ASOF LEFT JOIN free ON r.PULocationID = free.zone AND r.request_datetime >= free.free_at
)
SELECT CAST(year AS INTEGER) AS year, PULocationID, COUNT(*) AS requests, COUNT(gap) AS with_taxi,
       COUNT(*) FILTER (WHERE gap <= 600) AS within_limit, AVG(gap) AS mean_gap_seconds
FROM gaps GROUP BY ALL
