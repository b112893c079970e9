-- Every record of the metrics topic whose value contains 'job-sm'.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp"
FROM metric_records
WHERE topic = 'ops.metrics' AND contains(value, 'job-sm')
