-- Shared-ride and wheelchair-accessible requests and matches per licensee and year.
WITH c AS (
    SELECT hvfhs_license_num, CAST(year(pickup_datetime) AS INTEGER) AS year, COUNT(*) AS trips,
           COUNT(*) FILTER (WHERE COALESCE(upper(regexp_replace(shared_request_flag, '^\s+|\s+$', '', 'g')) = 'Y', false)) AS shared_requested,
           COUNT(*) FILTER (WHERE COALESCE(upper(regexp_replace(shared_match_flag, '^\s+|\s+$', '', 'g')) = 'Y', false)) AS shared_matched,
           COUNT(*) FILTER (WHERE COALESCE(upper(regexp_replace(wav_request_flag, '^\s+|\s+$', '', 'g')) = 'Y', false)) AS wav_requested,
           COUNT(*) FILTER (WHERE COALESCE(upper(regexp_replace(wav_match_flag, '^\s+|\s+$', '', 'g')) = 'Y', false)) AS wav_matched
    FROM hvfhs_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN shared_requested > 0 THEN CAST(shared_matched AS DOUBLE) / shared_requested END AS match_rate FROM c
