-- At every 1-second tick holding a record, every key seen so far with its latest value.
WITH r AS (
    SELECT DISTINCT key, value, "partition", "offset", "timestamp"
    FROM chat_records
    WHERE topic = 'chat.lines' AND key IS NOT NULL
),
b AS (
    SELECT *, floor(epoch_us("timestamp") / 1000000)::BIGINT AS bucket FROM r
),
kb AS (
    SELECT key, bucket, value
    FROM (SELECT *, row_number() OVER (PARTITION BY key, bucket ORDER BY "partition" DESC, "offset" DESC) AS rn FROM b)
    WHERE rn = 1
),
ticks AS (SELECT DISTINCT bucket FROM b),
runs AS (
    SELECT key, bucket, value, lead(bucket) OVER (PARTITION BY key ORDER BY bucket) AS next_bucket FROM kb
)
SELECT to_timestamp(t.bucket) AS tick_start, runs.key, runs.value
FROM runs
JOIN ticks t ON t.bucket >= runs.bucket AND (runs.next_bucket IS NULL OR t.bucket < runs.next_bucket)
