-- Records and value bytes per topic partition per minute of record time.
WITH r AS (
    SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM metric_records
)
SELECT topic, "partition", to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS minute_start,
       count(*)::BIGINT AS records,
       sum(coalesce(octet_length(encode(value)), 0))::BIGINT AS value_bytes
FROM r
GROUP BY topic, "partition", floor(epoch_us("timestamp") / 60000000)
