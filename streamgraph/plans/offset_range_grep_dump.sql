-- Records of the offset range whose value contains 'job-sm'.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp"
FROM metric_records
WHERE topic = 'ops.metrics' AND "partition" = 0 AND "offset" >= 14813580 AND "offset" < 14813610
  AND contains(value, 'job-sm')
