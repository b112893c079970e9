-- Distinct records per non-null key of the metrics topic.
SELECT key, count(*)::BIGINT AS records
FROM (SELECT DISTINCT topic, "partition", "offset", key FROM metric_records WHERE topic = 'ops.metrics')
WHERE key IS NOT NULL
GROUP BY key
