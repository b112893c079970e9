-- Per topic partition: distinct records, offset bounds, next offset, timestamp bounds.
SELECT topic, "partition",
       count(DISTINCT "offset")::BIGINT AS records,
       min("offset") AS first_offset,
       max("offset") AS last_offset,
       max("offset") + 1 AS next_offset,
       min("timestamp") AS min_timestamp,
       max("timestamp") AS max_timestamp
FROM metric_records
GROUP BY topic, "partition"
