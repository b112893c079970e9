-- Per non-null key of the chat topic, the value of its last record by partition, then offset.
SELECT key, value, "partition", "offset"
FROM (
    SELECT key, value, "partition", "offset",
           row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) AS rn
    FROM chat_records
    WHERE topic = 'chat.lines' AND key IS NOT NULL
)
WHERE rn = 1
