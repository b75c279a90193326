-- Exact repeated rows in each raw trip table.
    SELECT 'yellow_trips' AS table_name, CAST(COALESCE(SUM(copies), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
           COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups,
           CAST(COALESCE(SUM(copies), 0) - COUNT(*) AS BIGINT) AS extra_copies, COALESCE(MAX(copies), 1) AS max_copies
    FROM (SELECT *, COUNT(*) AS copies FROM yellow_trips GROUP BY ALL) g
UNION ALL
    SELECT 'yellow_trips_legacy' AS table_name, CAST(COALESCE(SUM(copies), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
           COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups,
           CAST(COALESCE(SUM(copies), 0) - COUNT(*) AS BIGINT) AS extra_copies, COALESCE(MAX(copies), 1) AS max_copies
    FROM (SELECT *, COUNT(*) AS copies FROM yellow_trips_legacy GROUP BY ALL) g
UNION ALL
    SELECT 'green_trips' AS table_name, CAST(COALESCE(SUM(copies), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
           COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups,
           CAST(COALESCE(SUM(copies), 0) - COUNT(*) AS BIGINT) AS extra_copies, COALESCE(MAX(copies), 1) AS max_copies
    FROM (SELECT *, COUNT(*) AS copies FROM green_trips GROUP BY ALL) g
UNION ALL
    SELECT 'hvfhs_trips' AS table_name, CAST(COALESCE(SUM(copies), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
           COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups,
           CAST(COALESCE(SUM(copies), 0) - COUNT(*) AS BIGINT) AS extra_copies, COALESCE(MAX(copies), 1) AS max_copies
    FROM (SELECT *, COUNT(*) AS copies FROM hvfhs_trips GROUP BY ALL) g
UNION ALL
    SELECT 'fhv_trips' AS table_name, CAST(COALESCE(SUM(copies), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
           COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups,
           CAST(COALESCE(SUM(copies), 0) - COUNT(*) AS BIGINT) AS extra_copies, COALESCE(MAX(copies), 1) AS max_copies
    FROM (SELECT *, COUNT(*) AS copies FROM fhv_trips GROUP BY ALL) g
