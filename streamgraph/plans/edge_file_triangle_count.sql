-- Per vertex of the accepted edge-list lines, the triangles through it.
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
),
simple AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM edges WHERE src <> dst),
tri AS (
    SELECT e1.u AS a, e1.v AS b, e2.v AS c
    FROM simple e1
    JOIN simple e2 ON e1.u = e2.u AND e1.v < e2.v
    JOIN simple e3 ON e3.u = e1.v AND e3.v = e2.v
),
per AS (SELECT id, count(*) AS t FROM (SELECT a AS id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) GROUP BY id),
ids AS (SELECT src AS id FROM edges UNION SELECT dst AS id FROM edges),
counts AS (SELECT ids.id, coalesce(per.t, 0)::BIGINT AS triangles FROM ids LEFT JOIN per ON ids.id = per.id)
SELECT id, triangles FROM counts
