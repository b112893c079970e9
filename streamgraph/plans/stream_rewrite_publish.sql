-- 'job-sm' records with every 'job' replaced by 'WORKER', under the key 'my_key'.
SELECT DISTINCT "partition", "offset", 'my_key' AS key, replace(value, 'job', 'WORKER') AS value
FROM metric_records
WHERE topic = 'ops.metrics' AND contains(value, 'job-sm')
