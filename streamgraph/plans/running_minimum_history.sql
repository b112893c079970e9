-- For each valid reading, the key's minimum reading up to and including it.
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
),
m AS (
    SELECT *, min({'n': n, 'p': "partition", 'o': "offset", 't': tag}) OVER (
                  PARTITION BY key ORDER BY "partition", "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mm
    FROM v
    WHERE n IS NOT NULL AND tag IS NOT NULL
)
SELECT "partition", "offset", key, n, tag, mm.n AS min_n, mm.t AS min_tag FROM m
