-- Keys of each topic seen in more than one partition.
WITH r AS (
    SELECT DISTINCT topic, "partition", "offset", key FROM metric_records
)
SELECT topic, key, count(DISTINCT "partition")::BIGINT AS partitions, count(*)::BIGINT AS records
FROM r
WHERE key IS NOT NULL
GROUP BY topic, key
HAVING count(DISTINCT "partition") > 1
