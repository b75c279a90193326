-- Raw trips with a missing pickup, a pickup outside 2019-2023, or a dropoff before pickup.
    SELECT 'yellow_trips' AS table_name, r.reason, COUNT(*) AS trips
    FROM yellow_trips,
         (VALUES ('null_pickup'), ('before_span'), ('after_span'), ('dropoff_before_pickup')) r(reason)
    WHERE (r.reason = 'null_pickup' AND tpep_pickup_datetime IS NULL)
       OR (r.reason = 'before_span' AND tpep_pickup_datetime < TIMESTAMP '2019-01-01 00:00:00')
       OR (r.reason = 'after_span' AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00')
       OR (r.reason = 'dropoff_before_pickup' AND tpep_dropoff_datetime < tpep_pickup_datetime)
    GROUP BY ALL
UNION ALL
    SELECT 'yellow_trips_legacy' AS table_name, r.reason, COUNT(*) AS trips
    FROM yellow_trips_legacy,
         (VALUES ('null_pickup'), ('before_span'), ('after_span'), ('dropoff_before_pickup')) r(reason)
    WHERE (r.reason = 'null_pickup' AND tpep_pickup_datetime IS NULL)
       OR (r.reason = 'before_span' AND tpep_pickup_datetime < TIMESTAMP '2019-01-01 00:00:00')
       OR (r.reason = 'after_span' AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00')
       OR (r.reason = 'dropoff_before_pickup' AND tpep_dropoff_datetime < tpep_pickup_datetime)
    GROUP BY ALL
UNION ALL
    SELECT 'green_trips' AS table_name, r.reason, COUNT(*) AS trips
    FROM green_trips,
         (VALUES ('null_pickup'), ('before_span'), ('after_span'), ('dropoff_before_pickup')) r(reason)
    WHERE (r.reason = 'null_pickup' AND lpep_pickup_datetime IS NULL)
       OR (r.reason = 'before_span' AND lpep_pickup_datetime < TIMESTAMP '2019-01-01 00:00:00')
       OR (r.reason = 'after_span' AND lpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00')
       OR (r.reason = 'dropoff_before_pickup' AND lpep_dropoff_datetime < lpep_pickup_datetime)
    GROUP BY ALL
UNION ALL
    SELECT 'hvfhs_trips' AS table_name, r.reason, COUNT(*) AS trips
    FROM hvfhs_trips,
         (VALUES ('null_pickup'), ('before_span'), ('after_span'), ('dropoff_before_pickup')) r(reason)
    WHERE (r.reason = 'null_pickup' AND pickup_datetime IS NULL)
       OR (r.reason = 'before_span' AND pickup_datetime < TIMESTAMP '2019-01-01 00:00:00')
       OR (r.reason = 'after_span' AND pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00')
       OR (r.reason = 'dropoff_before_pickup' AND dropoff_datetime < pickup_datetime)
    GROUP BY ALL
UNION ALL
    SELECT 'fhv_trips' AS table_name, r.reason, COUNT(*) AS trips
    FROM fhv_trips,
         (VALUES ('null_pickup'), ('before_span'), ('after_span'), ('dropoff_before_pickup')) r(reason)
    WHERE (r.reason = 'null_pickup' AND pickup_datetime IS NULL)
       OR (r.reason = 'before_span' AND pickup_datetime < TIMESTAMP '2019-01-01 00:00:00')
       OR (r.reason = 'after_span' AND pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00')
       OR (r.reason = 'dropoff_before_pickup' AND dropOff_datetime < pickup_datetime)
    GROUP BY ALL
