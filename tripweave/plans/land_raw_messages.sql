-- Every distinct captured message, unparsed, byte for byte.
SELECT DISTINCT topic, partition, "offset", "timestamp", value
FROM trip_messages
