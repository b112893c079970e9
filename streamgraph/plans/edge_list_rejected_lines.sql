-- Edge-list lines that are neither skipped (empty, '#') nor accepted.
WITH fld AS (
    SELECT value,
           CASE WHEN rtrim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(rtrim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                           '[ \t\n\x0B\f\r]+') END AS f
    FROM follow_lines
    WHERE value <> '' AND NOT starts_with(value, '#')
)
SELECT value AS line
FROM fld
WHERE NOT (coalesce(regexp_full_match(f[1], '[+-]?[0-9]+'), false) AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
           AND coalesce(regexp_full_match(f[2], '[+-]?[0-9]+'), false) AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
