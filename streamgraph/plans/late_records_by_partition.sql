-- Per topic partition: records, late records (timestamp before the latest
-- timestamp of lower offsets) and the largest lateness in seconds.
WITH r AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM metric_records
),
s AS (
    SELECT topic, "partition",
           epoch_us(max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
             - epoch_us("timestamp") AS lateness
    FROM r
)
SELECT topic, "partition", count(*)::BIGINT AS records,
       count(*) FILTER (WHERE lateness > 0)::BIGINT AS late_records,
       coalesce(max(lateness) FILTER (WHERE lateness > 0), 0) / 1000000.0 AS max_lateness_seconds
FROM s
GROUP BY topic, "partition"
