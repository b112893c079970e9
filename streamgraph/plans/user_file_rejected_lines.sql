-- User lines without a 64-bit id in the first field or without a second field.
WITH uf AS (
    SELECT value,
           CASE WHEN value = '' THEN ['']
                WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ','), ',') END AS f
    FROM user_lines
)
SELECT value AS line
FROM uf
WHERE NOT (coalesce(regexp_full_match(f[1], '[+-]?[0-9]+'), false) AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
           AND f[2] IS NOT NULL)
