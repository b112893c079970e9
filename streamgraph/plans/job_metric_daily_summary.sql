-- Measurements '<host>, <metric>, <job>, <number>' per day, job and metric.
WITH r AS (
    SELECT DISTINCT "partition", "offset", value, epoch_us("timestamp") // 86400000000 AS day
    FROM metric_records
    WHERE topic = 'ops.metrics'
),
f AS (
    SELECT day, list_transform(string_split(rtrim(value, ','), ','), lambda x: trim(x, ' ')) AS f FROM r
),
m AS (
    SELECT DATE '1970-01-01' + day::INTEGER AS day, f[3] AS job, f[2] AS metric, f[4]::DOUBLE AS number
    FROM f
    WHERE len(f) = 4 AND NOT list_contains(f, '') AND regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?')
)
SELECT day, job, metric, count(*)::BIGINT AS measurements, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value, quantile_disc(number, 0.95) AS p95_value
FROM m
GROUP BY ALL
