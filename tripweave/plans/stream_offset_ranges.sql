-- Unbroken runs of message offsets, with repeats and the gap before each run.
WITH messages AS (
    SELECT topic, partition, "offset" AS place, COUNT(*) AS copies FROM trip_messages GROUP BY ALL
), placed AS (
    SELECT *, place - row_number() OVER (PARTITION BY topic, partition ORDER BY place) AS run FROM messages
), runs AS (
    SELECT topic, partition, MIN(place) AS first_offset, MAX(place) AS last_offset, COUNT(*) AS messages, CAST(SUM(copies - 1) AS BIGINT) AS repeats
    FROM placed GROUP BY topic, partition, run
)
SELECT *, COALESCE(first_offset - lag(last_offset) OVER (PARTITION BY topic, partition ORDER BY first_offset) - 1, 0) AS missing_before FROM runs
