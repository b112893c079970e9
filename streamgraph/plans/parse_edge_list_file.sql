-- Accepted edge-list lines as (src, dst).
WITH ln AS (
    SELECT value FROM follow_lines WHERE value <> '' AND NOT starts_with(value, '#')
),
fld AS (
    SELECT CASE WHEN rtrim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(rtrim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                           '[ \t\n\x0B\f\r]+') END AS f
    FROM ln
),
edges AS (
    SELECT src, dst FROM (
        SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
               CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst
        FROM fld)
    WHERE src IS NOT NULL AND dst IS NOT NULL
)
SELECT src, dst FROM edges
