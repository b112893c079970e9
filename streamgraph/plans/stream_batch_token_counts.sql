-- Comma-separated token counts per 2-second record-time window aligned to the epoch.
WITH r AS (
    SELECT DISTINCT topic, "partition", "offset", value, "timestamp"
    FROM metric_records
    WHERE topic = 'ops.metrics' AND value IS NOT NULL
)
SELECT to_timestamp(w * 2) AS window_start, token, count(*)::BIGINT AS count
FROM (
    SELECT floor(epoch_us("timestamp") / 2000000)::BIGINT AS w,
           unnest(CASE WHEN value = '' THEN ['']
                       WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ','), ',') END) AS token
    FROM r
)
GROUP BY w, token
