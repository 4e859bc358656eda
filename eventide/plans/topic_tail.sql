-- Every topic message value as text, unparsed.
SELECT topic, partition, "offset", timestamp, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value_text
FROM entity_messages
