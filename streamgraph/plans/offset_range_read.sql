-- One partition of the metrics topic between two offsets, end exclusive; one row per record.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp"
FROM metric_records
WHERE topic = 'ops.metrics' AND "partition" = 0 AND "offset" >= 14813580 AND "offset" < 14813610
