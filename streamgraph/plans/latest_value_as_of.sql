-- Per key, the last record stamped at or before 2026-11-15 12:00:00 UTC.
SELECT key, value, "partition", "offset"
FROM (
    SELECT key, value, "partition", "offset",
           row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) AS rn
    FROM chat_records
    WHERE topic = 'chat.lines' AND key IS NOT NULL
      AND "timestamp" <= TIMESTAMPTZ '2026-11-15 12:00:00+00'
)
WHERE rn = 1
