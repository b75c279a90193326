-- Per plain for-hire base, trips with no affiliated base or a different one.
WITH t AS (
    SELECT upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')) AS base, upper(regexp_replace(Affiliated_base_number, '^\s+|\s+$', '', 'g')) AS affiliated FROM fhv_trips
)
SELECT base, COUNT(*) AS trips, COUNT(*) FILTER (WHERE affiliated IS NULL OR affiliated = '') AS unaffiliated,
       COUNT(*) FILTER (WHERE affiliated IS NOT NULL AND affiliated <> '' AND affiliated <> base) AS mismatched
FROM t GROUP BY ALL
