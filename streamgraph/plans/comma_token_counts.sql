-- Comma-separated tokens over all distinct records of the metrics topic.
WITH r AS (
    SELECT DISTINCT topic, "partition", "offset", value
    FROM metric_records
    WHERE topic = 'ops.metrics' AND value IS NOT NULL
)
SELECT token, count(*)::BIGINT AS count
FROM (
    SELECT unnest(CASE WHEN value = '' THEN ['']
                       WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ','), ',') END) AS token
    FROM r
)
GROUP BY token
