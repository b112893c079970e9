-- Per sensor key, the smallest valid '<integer>_<tag>' reading; ties go to the
-- earliest record by partition, then offset.
WITH r AS (
    SELECT DISTINCT key, value, "partition", "offset"
    FROM reading_records
    WHERE topic = 'sensor.readings' AND key IS NOT NULL AND value IS NOT NULL
),
p AS (
    SELECT *, CASE WHEN value = '' THEN ['']
                   WHEN rtrim(value, '_') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, '_'), '_') END AS f
    FROM r
),
v AS (
    SELECT key, "partition", "offset",
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS n,
           f[2] AS tag
    FROM p
)
SELECT key, n, tag, "partition", "offset"
FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY n, "partition", "offset") AS rn
    FROM v
    WHERE n IS NOT NULL AND tag IS NOT NULL
)
WHERE rn = 1
