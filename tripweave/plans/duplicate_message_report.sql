-- Captured, distinct and redelivered messages per topic and partition, with offset gaps.
WITH o AS (
    SELECT topic, partition, "offset", COUNT(*) AS copies FROM trip_messages GROUP BY ALL
)
SELECT topic, CAST(partition AS INTEGER) AS partition, CAST(SUM(copies) AS BIGINT) AS captured, COUNT(*) AS distinct_messages,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeats, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       MAX("offset") - MIN("offset") + 1 - COUNT(*) AS gaps
FROM o GROUP BY topic, partition
