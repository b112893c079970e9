-- Sensor records the running minimum cannot use, with the first reason that applies.
WITH r AS (
    SELECT DISTINCT "partition", "offset", key, value
    FROM reading_records
    WHERE topic = 'sensor.readings'
),
p AS (
    SELECT *, CASE WHEN value = '' THEN ['']
                   WHEN rtrim(value, '_') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, '_'), '_') END AS f
    FROM r
),
v AS (
    SELECT "partition", "offset", key, value,
           CASE WHEN key IS NULL THEN 'null_key'
                WHEN value IS NULL THEN 'null_value'
                WHEN NOT coalesce(regexp_full_match(f[1], '[+-]?[0-9]+'), false)
                     OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad_number'
                WHEN f[2] IS NULL THEN 'no_tag' END AS reason
    FROM p
)
SELECT "partition", "offset", key, value, reason FROM v WHERE reason IS NOT NULL
