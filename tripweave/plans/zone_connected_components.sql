-- The smallest zone reachable from each zone over links of at least 50 trips in either direction.
WITH RECURSIVE t AS (
    SELECT pu, dz FROM (SELECT 'y' AS flag, tpep_pickup_datetime AS pickup, PULocationID AS pu, DOLocationID AS dz, fare_amount AS fare FROM yellow_trips
    UNION ALL SELECT 'g', lpep_pickup_datetime, PULocationID, DOLocationID, fare_amount FROM green_trips
    UNION ALL SELECT 'other', pickup_datetime, PULocationID, DOLocationID, base_passenger_fare FROM hvfhs_trips) WHERE pu IS NOT NULL AND dz IS NOT NULL
), nodes AS (
    SELECT pu AS n FROM t UNION SELECT dz FROM t
), pairs AS (
    SELECT least(pu, dz) AS a, greatest(pu, dz) AS b, COUNT(*) AS c FROM t WHERE pu <> dz GROUP BY ALL
), links AS (
    SELECT a AS u, b AS v FROM pairs WHERE c >= 50 UNION SELECT b, a FROM pairs WHERE c >= 50
), reach(src, dst) AS (
    SELECT n, n FROM nodes
    UNION
    SELECT r.src, l.v FROM reach r JOIN links l ON l.u = r.dst
)
SELECT CAST(src AS INTEGER) AS location_id, CAST(MIN(dst) AS INTEGER) AS component FROM reach GROUP BY src
