-- Plain for-hire trips parsed from the distinct messages of the for-hire topic, not cleaned.
WITH m AS (
    SELECT DISTINCT topic, partition, "offset", value FROM trip_messages WHERE topic = 'forhire_vehicle_topic'
), j AS (
    SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) ELSE 'null' END AS j FROM m
), o AS (
    SELECT CASE WHEN json_type(j) = 'OBJECT' THEN j ELSE '{}' END AS o FROM j
), raw AS (
    SELECT CASE WHEN json_extract_string(o, '$."dispatching_base_num"') = 'NaN' THEN NULL ELSE json_extract_string(o, '$."dispatching_base_num"') END AS dispatching_base_num, TRY_CAST(json_extract_string(o, '$."pickup_datetime"') AS TIMESTAMP) AS pickup_datetime, TRY_CAST(json_extract_string(o, '$."dropOff_datetime"') AS TIMESTAMP) AS dropOff_datetime, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."PUlocationID"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."PUlocationID"') AS DOUBLE) END AS PUlocationID, CASE WHEN isnan(TRY_CAST(json_extract_string(o, '$."DOlocationID"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(o, '$."DOlocationID"') AS DOUBLE) END AS DOlocationID, CASE WHEN json_extract_string(o, '$."SR_Flag"') = 'NaN' THEN NULL ELSE json_extract_string(o, '$."SR_Flag"') END AS SR_Flag, CASE WHEN json_extract_string(o, '$."Affiliated_base_number"') = 'NaN' THEN NULL ELSE json_extract_string(o, '$."Affiliated_base_number"') END AS Affiliated_base_number
    FROM o
)
SELECT * FROM raw
