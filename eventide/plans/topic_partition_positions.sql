-- Per topic and partition: message count, first offset, next offset to read, last append time.
SELECT topic, partition, count(*) AS messages, min("offset") AS first_offset, max("offset") + 1 AS next_offset,
       max(timestamp) AS last_timestamp
FROM entity_messages GROUP BY topic, partition
