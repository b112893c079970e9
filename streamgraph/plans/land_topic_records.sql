-- Every record once (copies are equal in all columns).
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM metric_records
