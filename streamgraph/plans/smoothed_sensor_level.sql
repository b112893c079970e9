-- Per sensor, its valid readings smoothed exponentially in record order.
WITH r AS (
    SELECT DISTINCT key, "partition", "offset", string_split(rtrim(value, '_'), '_') AS f
    FROM reading_records
    WHERE topic = 'sensor.readings' AND key IS NOT NULL AND value IS NOT NULL
),
v AS (
    SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS n
    FROM r
    WHERE len(f) >= 2
)
SELECT key, list_reduce(list(n::DOUBLE ORDER BY "partition", "offset"), lambda level, x: 0.9::DOUBLE * level + 0.1::DOUBLE * x) AS level,
       count(*)::BIGINT AS readings
FROM v
WHERE n IS NOT NULL
GROUP BY key
